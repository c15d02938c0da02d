-- Sent notifications per day, center and channel.
SELECT sent_at::DATE AS notification_date, center_id, channel, count(*) AS total_notifications,
    count(*) FILTER (delivery_status = 'DELIVERED') AS delivered_count,
    count(*) FILTER (delivery_status IN ('FAILED', 'BOUNCED')) AS failed_count,
    count(*) FILTER (delivery_status = 'READ') AS read_count,
    avg(delay) AS avg_send_delay_minutes, avg(wait) AS avg_hours_to_read,
    delivered_count / count(*) AS delivery_rate, failed_count / count(*) AS failure_rate,
    if(delivered_count > 0, read_count / delivered_count, NULL) AS read_rate,
    count(*) FILTER (retry_count > 2) AS high_retry_count
FROM labelled_notifications
GROUP BY notification_date, center_id, channel
HAVING notification_date IS NOT NULL
