-- The newest row of each governance rule.
SELECT rule_id AS raw_id, * REPLACE (
        upper(trim(rule_id, ' ')) AS rule_id,
        upper(trim(rule_category, ' ')) AS rule_category,
        upper(trim(rule_subcategory, ' ')) AS rule_subcategory,
        upper(trim(applies_to_domain, ' ')) AS applies_to_domain,
        upper(trim(enforcement_level, ' ')) AS enforcement_level),
    is_active AND DATE '2024-02-01' BETWEEN effective_date AND coalesce(expiry_date, 'infinity') AS in_force
FROM (SELECT governance_rule.*, record_no, _loaded_at FROM raw_catalog)
WHERE rule_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY _loaded_at DESC, record_no DESC) = 1
