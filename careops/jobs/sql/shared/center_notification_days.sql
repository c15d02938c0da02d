-- Notification outcomes per center and day of sending.
SELECT sent_at::DATE AS metric_date, center_id, count(*) AS total_notifications,
    count(*) FILTER (delivery_status = 'DELIVERED') AS delivered_count,
    count(*) FILTER (delivery_status IN ('FAILED', 'BOUNCED')) AS failed_count,
    count(*) FILTER (delivery_status = 'READ') AS read_count,
    avg(delay) AS avg_send_delay_minutes, avg(wait) AS avg_hours_to_read,
    delivered_count / count(*) AS delivery_rate, failed_count / count(*) AS failure_rate,
    CASE WHEN delivered_count > 0 THEN read_count / delivered_count END AS read_rate
FROM current_notifications
WHERE center_id IS NOT NULL
GROUP BY metric_date, center_id
