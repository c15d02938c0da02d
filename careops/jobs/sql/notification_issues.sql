-- The notifications with a problem.
SELECT raw_id, notification_id, center_id, channel, delivery_status, ifnull(retry_count, 0) AS retry_count,
    delay AS send_delay_minutes, delivery_status IN ('FAILED', 'BOUNCED') AS is_failed_flag,
    (retry_count > 2) IS TRUE AS is_high_retry_flag,
    (sent_at IS NULL AND scheduled_send_at < DATE '2024-02-01') IS TRUE AS is_stuck_flag,
    (delay > 15) IS TRUE AS is_late_send_flag
FROM labelled_notifications
WHERE true IN (is_failed_flag, is_high_retry_flag, is_stuck_flag, is_late_send_flag)
