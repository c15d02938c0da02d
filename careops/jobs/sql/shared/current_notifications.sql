-- The newest row of each notification.
SELECT notification_id AS raw_id, * REPLACE (
        upper(trim(notification_id, ' ')) AS notification_id,
        upper(trim(center_id, ' ')) AS center_id,
        upper(trim(related_entity_type, ' ')) AS related_entity_type,
        upper(trim(related_entity_id, ' ')) AS related_entity_id,
        upper(trim(notification_type, ' ')) AS notification_type,
        upper(trim(notification_category, ' ')) AS notification_category,
        upper(trim(channel, ' ')) AS channel,
        upper(trim(delivery_status, ' ')) AS delivery_status),
    date_diff('minute', scheduled_send_at, sent_at) AS delay,
    date_diff('hour', sent_at, read_at) AS wait
FROM raw_notification
WHERE notification_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY notification_id ORDER BY _loaded_at DESC, _source_file DESC) = 1
