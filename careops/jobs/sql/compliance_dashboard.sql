-- Violations per entity and category of rule in force.
SELECT entity_id, rule_category, count(*) AS total_violations, count(*) FILTER (is_open) AS open_violations,
    count(*) FILTER (is_high) AS high_severity_violations,
    round(10000 * open_violations / total_violations) / 10000 AS open_violation_rate,
    round(10000 * high_severity_violations / total_violations) / 10000 AS high_severity_rate
FROM ruled_violations
GROUP BY entity_id, rule_category
