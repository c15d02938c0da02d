-- Appointment rows by day, provider and service.
SELECT grain, grain_value, count(*) AS total_appointments,
    count(*) FILTER (status = 'COMPLETED') AS completed, count(*) FILTER (status = 'CANCELLED') AS cancelled,
    round(10000 * completed / total_appointments) / 100 AS completion_rate,
    round(10000 * cancelled / total_appointments) / 100 AS cancellation_rate,
    count(*) FILTER (overdue) AS overdue_count
FROM (
    SELECT unnest(['day', 'provider', 'service']) AS grain,
        unnest([strftime(scheduled_date, '%Y-%m-%d'), provider_id, upper(trim(appointment_type, ' '))]) AS grain_value,
        upper(unnest([appointment_status, trim(appointment_status, ' '), appointment_status])) AS status,
        scheduled_date < DATE '2024-02-01' AND upper(appointment_status) <> 'COMPLETED' AS overdue
    FROM raw_appointment
)
GROUP BY grain, grain_value
