-- Every violation row with the rules in force that match it.
SELECT violation_id, rule_id, entity_id, rule_category, enforcement_level,
    (status ILIKE 'open') IS TRUE AS is_open, (severity ILIKE 'high') IS TRUE AS is_high
FROM received_violations LEFT JOIN (FROM labelled_rules WHERE in_force) USING (rule_id)
