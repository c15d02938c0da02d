-- Every violation row that has its required keys.
SELECT violation.*, record_no, _loaded_at FROM raw_registry
WHERE violation.violation_id IS NOT NULL AND violation.rule_id IS NOT NULL
