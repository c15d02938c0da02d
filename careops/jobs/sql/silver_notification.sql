-- The recipient, masked contacts and delays of each notification.
SELECT raw_id, notification_id, center_id,
    if(participant_id IS NULL, if(caregiver_id IS NULL, 'SYSTEM', 'STAFF'),
        if(caregiver_id IS NULL, 'PARTICIPANT', 'BOTH')) AS recipient_type,
    channel, delivery_status,
    '***-***-' || trim(recipient_phone, ' ')[-4:] AS recipient_phone_masked,
    '***@' || regexp_extract(trim(recipient_email, ' '), '@([^@]*)', 1) AS recipient_email_masked,
    delay AS send_delay_minutes, wait AS hours_to_read, ifnull(retry_count, 0) AS retry_count,
    delivery_status = 'DELIVERED' AND read_at IS NULL AS is_unread_flag
FROM labelled_notifications
