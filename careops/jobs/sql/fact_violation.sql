-- Every violation row with its rule.
SELECT violation_id, rule_id, entity_id, is_open::INTEGER AS is_open_flag, is_high::INTEGER AS is_high_flag,
    rule_category, enforcement_level
FROM ruled_violations
