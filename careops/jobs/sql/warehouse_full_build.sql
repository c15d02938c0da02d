-- The number of records and the newest load of each feed.
SELECT dataset, count(DISTINCT [id]) AS row_count, max(_loaded_at) AS newest_load
FROM (
    SELECT dataset, id, _loaded_at FROM versioned_rows
    UNION ALL SELECT 'appointment', raw_id, _loaded_at FROM current_appointments
    UNION ALL SELECT 'transportation', raw_id, _loaded_at FROM current_trips
    UNION ALL SELECT 'clinical_assessment', raw_id, _loaded_at FROM current_assessments
    UNION ALL SELECT 'governance_rule', raw_id, _loaded_at FROM current_rules
    UNION ALL SELECT 'audit_log', audit_log_id, _loaded_at FROM audit_events
    UNION ALL SELECT 'identity_link', record_no::VARCHAR, _loaded_at FROM current_links
)
GROUP BY dataset
