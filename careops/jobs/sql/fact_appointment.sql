-- One appointment per cleaned id.
SELECT DISTINCT ON (appointment_id) appointment_id, participant_id, provider_id, center_id,
    scheduled_date AS appointment_date,
    if(appointment_status IN ('SCHEDULED', 'COMPLETED', 'CANCELLED', 'NO_SHOW'), appointment_status, 'UNKNOWN')
        AS appointment_status,
    if(appointment_status = 'COMPLETED', 1, 0) AS completed_flag,
    if(appointment_status = 'NO_SHOW', 1, 0) AS no_show_flag,
    _loaded_at AS loaded_timestamp
FROM current_appointments
ORDER BY _loaded_at DESC, participant_id NULLS LAST, provider_id NULLS LAST, center_id NULLS LAST, raw_id DESC
