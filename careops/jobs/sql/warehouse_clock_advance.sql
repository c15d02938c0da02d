-- Every flag of every record on each of the three days, kept where it differs from the day before.
WITH days AS (SELECT unnest([DATE '2024-02-01', DATE '2024-02-02', DATE '2024-03-01']) AS as_of)
SELECT as_of, flag, raw_id, state IS TRUE AS new_value
FROM (
    SELECT as_of, 'follow_up_overdue' AS flag, raw_id, due < as_of AS state FROM current_visits, days
    UNION ALL SELECT as_of, 'refill_due_soon', raw_id, as_of - last_refill_date::DATE >= days_supply::BIGINT - 7
        FROM current_medications, days
    UNION ALL SELECT as_of, 'stale_active', raw_id, medication_status = 'ACTIVE' AND end_date < as_of
        FROM current_medications, days
    UNION ALL SELECT as_of, 'license_expired', raw_id, license_expiry_date < as_of
        FROM (SELECT DISTINCT ON (raw_id) * FROM received_caregivers ORDER BY _loaded_at DESC, record_no DESC), days
    UNION ALL SELECT as_of, 'contract_active', raw_id,
            as_of BETWEEN contract_start_date AND coalesce(contract_end_date, 'infinity')
        FROM current_providers, days
)
QUALIFY new_value <> lag(new_value) OVER (PARTITION BY flag, raw_id ORDER BY as_of)
