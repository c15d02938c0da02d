-- Current rules with their category and strictness held to the vocabularies.
SELECT * REPLACE (
    if(rule_category NOT IN ('HIPAA', 'CMS', 'STATE_REGULATION', 'INTERNAL'),
        'OTHER', ifnull(rule_category, 'UNKNOWN')) AS rule_category,
    if(enforcement_level NOT IN ('HARD_BLOCK', 'SOFT_WARNING', 'AUDIT_ONLY'),
        'OTHER', ifnull(enforcement_level, 'UNKNOWN')) AS enforcement_level)
FROM current_rules
