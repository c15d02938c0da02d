-- Rows per first-generation table, status and category.
SELECT dataset, status, category, count(*) AS row_count
FROM (
    SELECT 'appointment' AS dataset, upper(trim(appointment_status, ' ')) AS status,
        ifnull([if(upper(appointment_status) <> 'COMPLETED', 'OVERDUE', NULL), 'TODAY', 'UPCOMING']
            [2 + sign(scheduled_date::DATE - DATE '2024-02-01')], 'UNKNOWN') AS category
        FROM raw_appointment
    UNION ALL SELECT 'meal_delivery', upper(trim(delivery_status, ' ')),
        ifnull([if(upper(delivery_status) <> 'DELIVERED', 'MISSED', NULL), 'TODAY', 'UPCOMING']
            [2 + sign(meal_date - DATE '2024-02-01')], 'COMPLETED')
        FROM raw_meal_delivery
    UNION ALL SELECT 'governance_rule', ['INACTIVE', 'ACTIVE'][1 + is_active::INT],
        if(effective_date > DATE '2024-02-01', 'FUTURE', if(is_active AND effective_date NOTNULL, 'CURRENT', 'EXPIRED'))
        FROM (SELECT governance_rule.* FROM raw_catalog WHERE governance_rule IS NOT NULL)
    UNION ALL SELECT 'notification', upper(trim(delivery_status, ' ')),
        CASE upper(delivery_status) WHEN 'SENT' THEN 'SUCCESS' WHEN 'DELIVERED' THEN 'SUCCESS'
            WHEN 'FAILED' THEN 'FAILURE' ELSE 'PENDING' END
        FROM raw_notification
    UNION ALL SELECT 'transportation', ifnull(upper(transport_status), 'UNKNOWN'), NULL FROM raw_transportation
    UNION ALL SELECT 'caregiver', upper(trim(caregiver.status, ' ')), NULL FROM raw_basic WHERE caregiver IS NOT NULL
    UNION ALL SELECT 'clinical_visit',
            ifnull(upper(last(clinical_visit.status ORDER BY _loaded_at, record_no)), 'COMPLETED'), NULL
        FROM raw_basic WHERE clinical_visit IS NOT NULL GROUP BY clinical_visit.visit_id
    UNION ALL SELECT 'provider', ifnull(upper(last(provider.status ORDER BY _loaded_at, record_no)), 'ACTIVE'), NULL
        FROM raw_basic WHERE provider IS NOT NULL GROUP BY provider.provider_id
    UNION ALL SELECT 'participant', ifnull(last(participant.status ORDER BY _loaded_at, record_no), 'ACTIVE'), NULL
        FROM raw_basic WHERE participant IS NOT NULL GROUP BY participant.participant_id
)
GROUP BY ALL
