-- The lifecycle of each rule.
SELECT raw_id, rule_id, rule_category, enforcement_level,
    ifnull(list_position(['HARD_BLOCK', 'SOFT_WARNING', 'AUDIT_ONLY'], enforcement_level), 99) AS enforcement_rank,
    nullif(rule_category, 'UNKNOWN') NOT IN ('INTERNAL', 'OTHER') AS is_regulatory_flag,
    if(is_active IS FALSE, 'INACTIVE', if(age < 0, 'PENDING',
        if(days_left < 0, 'EXPIRED', if(days_left < 30, 'EXPIRING_SOON', 'ACTIVE')))) AS rule_status,
    in_force AS is_currently_enforceable_flag, age AS rule_age_days
FROM (
    SELECT *, DATE '2024-02-01' - effective_date AS age, expiry_date - DATE '2024-02-01' AS days_left
    FROM labelled_rules
)
