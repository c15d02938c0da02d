-- Pairs of a violation row and a rule row, per entity and category.
SELECT entity_id, governance_rule.rule_category, count(*) AS total_violations,
    count(*) FILTER (status ILIKE 'open') AS open_violations,
    count(*) FILTER (severity ILIKE 'high') AS high_severity_violations
FROM received_violations LEFT JOIN raw_catalog ON rule_id = governance_rule.rule_id
GROUP BY ALL
