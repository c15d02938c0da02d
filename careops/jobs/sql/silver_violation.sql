-- The resolution time and deadline of each violation.
WITH violations AS (
    SELECT DISTINCT ON (raw_id) violation_id AS raw_id, * REPLACE (
        upper(trim(violation_id, ' ')) AS violation_id,
        upper(trim(rule_id, ' ')) AS rule_id,
        upper(trim(entity_id, ' ')) AS entity_id,
        upper(trim(center_id, ' ')) AS center_id,
        upper(trim(severity, ' ')) AS severity,
        upper(trim(status, ' ')) AS status),
        DATE '2024-02-01' - violation_date::DATE AS age
    FROM received_violations
    ORDER BY _loaded_at DESC, record_no DESC
)
SELECT raw_id, violation_id, rule_id, entity_id, center_id,
    if(severity NOT IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW'),
        'OTHER', ifnull(severity, 'UNKNOWN')) AS severity,
    ifnull(list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'], severity), 99) AS severity_rank,
    if(status NOT IN ('OPEN', 'RESOLVED', 'WAIVED', 'ESCALATED'),
        'OTHER', ifnull(status, 'UNKNOWN')) AS status,
    status = 'OPEN' AND (severity = 'CRITICAL' OR severity = 'HIGH') AS is_open_critical_flag,
    date_diff('hour', violation_date, resolved_at) AS resolution_hours,
    resolved_at::DATE - violation_date::DATE AS resolution_days,
    if(status = 'OPEN', age, NULL) AS open_age_days,
    ((status = 'OPEN' OR status IS NULL) AND age > [1, 3, 7, 7][severity_rank]) IS TRUE AS is_sla_breached_flag
FROM violations
