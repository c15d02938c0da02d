-- The kind, outcome and lateness of each appointment.
SELECT raw_id, appointment_id, participant_id,
    coalesce(
        (SELECT arg_min(kind, place)
            FROM (VALUES (1, 'MEDICAL', 'MEDICAL_VISIT'), (2, 'THERAP', 'THERAPY'), (3, 'ASSESS', 'ASSESSMENT'),
                (4, 'DENTAL', 'DENTAL'), (5, 'SOCIAL', 'SOCIAL_WORK'), (6, 'NUTRI', 'NUTRITION'),
                (7, 'TRANSPORT', 'TRANSPORTATION')) kinds(place, keyword, kind)
            WHERE contains(upper(a.appointment_type), keyword)),
        if(appointment_type IS NULL, 'UNKNOWN', 'OTHER')) AS appointment_type,
    if(appointment_status IN ('SCHEDULED', 'COMPLETED', 'CANCELLED', 'NO_SHOW'), appointment_status, 'UNKNOWN')
        AS appointment_status,
    if(location_type NOT IN ('CENTER', 'HOME', 'TELEHEALTH', 'HOSPITAL'),
        'OTHER', ifnull(location_type, 'UNKNOWN')) AS location_type,
    a.appointment_status = 'COMPLETED' AS is_completed_flag,
    a.appointment_status = 'CANCELLED' AS is_cancelled_flag,
    a.appointment_status = 'NO_SHOW' AS is_no_show_flag,
    date_diff('minute', actual_start_time, actual_end_time) AS duration_minutes_actual,
    date_diff('minute', scheduled_date, actual_start_time) AS late_start_minutes,
    (late_start_minutes > 15) IS TRUE AS is_late_start_flag,
    recurrence_pattern IS NOT NULL AS is_recurring_flag
FROM current_appointments a
