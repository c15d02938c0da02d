-- Reading per type, category and channel.
SELECT
    if(notification_type NOT IN (
            'APPOINTMENT_REMINDER', 'CARE_ALERT', 'MED_REFILL', 'COMPLIANCE_ALERT', 'FOLLOW_UP_DUE', 'LAB_RESULT',
            'TRANSPORTATION_UPDATE', 'MEAL_DELIVERY_UPDATE', 'SYSTEM_ALERT'),
        'OTHER', ifnull(notification_type, 'UNKNOWN')) AS notification_type,
    if(notification_category NOT IN ('CLINICAL', 'OPERATIONAL', 'COMPLIANCE', 'SYSTEM'),
        'OTHER', ifnull(notification_category, 'UNKNOWN')) AS notification_category,
    channel, count(*) AS total_notifications,
    count(*) FILTER (delivery_status = 'DELIVERED') AS delivered_count,
    count(*) FILTER (delivery_status = 'READ') AS read_count,
    count(*) FILTER (delivery_status = 'DELIVERED' AND read_at IS NULL) AS unread_count,
    avg(wait) AS avg_time_to_read_hours,
    if(delivered_count > 0, read_count / delivered_count, NULL) AS read_rate,
    if(delivered_count > 0, unread_count / delivered_count, NULL) AS unread_rate
FROM labelled_notifications
GROUP BY 1, 2, 3
