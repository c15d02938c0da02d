-- Notifications per record that they concern.
SELECT
    if(related_entity_type NOT IN (
            'APPOINTMENT', 'CLINICAL_VISIT', 'TRANSPORTATION', 'MEDICATION', 'MEAL_DELIVERY', 'COMPLIANCE_VIOLATION'),
        'OTHER', ifnull(related_entity_type, 'UNKNOWN')) AS related_entity_type,
    related_entity_id, count(*) AS total_notifications,
    count(*) FILTER (delivery_status = 'DELIVERED') AS delivered_count,
    count(*) FILTER (delivery_status IN ('FAILED', 'BOUNCED')) AS failed_count,
    delivered_count / count(*) AS delivery_rate, failed_count / count(*) AS failure_rate
FROM current_notifications
WHERE related_entity_type IS NOT NULL
GROUP BY 1, 2
