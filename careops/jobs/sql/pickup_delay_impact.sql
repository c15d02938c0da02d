-- Appointments per center and class of pickup.
SELECT center_id,
    CASE WHEN list_max(delays) > 15 THEN 'LATE' WHEN list_max(delays) <= 15 THEN 'NOT_LATE'
        WHEN delays IS NOT NULL THEN 'NO_PICKUP' ELSE 'NO_TRIP' END AS pickup_class,
    count(*) AS appointments, count(*) FILTER (appointment_status = 'NO_SHOW') AS no_shows,
    count(*) FILTER (lateness > 15) AS late_starts, avg(lateness) AS avg_late_start_minutes
FROM (
    SELECT center_id, appointment_status, date_diff('minute', scheduled_date, actual_start_time) AS lateness,
        (SELECT list(delay) FROM current_trips
            WHERE appointment_id = a.appointment_id AND trip_direction = 'OUTBOUND') AS delays
    FROM current_appointments a
)
GROUP BY ALL
