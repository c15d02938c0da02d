-- The rules in force.
SELECT sha256(raw_id || strftime(_loaded_at, '||%Y-%m-%d %H:%M:%S.%g')) AS rule_sk, rule_id,
    trim(rule_name, ' ') AS rule_name,
    if(rule_subcategory NOT IN ('ENROLLMENT', 'BILLING', 'CARE_PLAN', 'REPORTING', 'MEDICATION', 'STAFFING'),
        'OTHER', ifnull(rule_subcategory, 'UNKNOWN')) AS rule_subcategory,
    if(applies_to_domain NOT IN (
            'PARTICIPANT', 'APPOINTMENT', 'CAREGIVER', 'CLINICAL', 'BILLING', 'TRANSPORTATION', 'MEAL_DELIVERY'),
        'OTHER', ifnull(applies_to_domain, 'CROSS_DOMAIN')) AS applies_to_domain,
    enforcement_level = 'HARD_BLOCK' AS is_hard_block_flag,
    (expiry_date - DATE '2024-02-01' <= 30) IS TRUE AS is_expiring_soon_flag
FROM current_rules
WHERE in_force
