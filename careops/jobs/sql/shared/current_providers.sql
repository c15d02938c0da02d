-- The newest row of each provider, with whether its contract is running.
SELECT provider_id AS raw_id, * REPLACE (
        upper(trim(provider_id, ' ')) AS provider_id,
        upper(trim(center_id, ' ')) AS center_id,
        upper(trim(provider_type, ' ')) AS provider_type,
        upper(trim(provider_subtype, ' ')) AS provider_subtype,
        upper(trim(network_status, ' ')) AS network_status),
    (DATE '2024-02-01' BETWEEN contract_start_date AND coalesce(contract_end_date, 'infinity')) IS TRUE AS running,
    contract_end_date - DATE '2024-02-01' AS days_left
FROM (SELECT provider.*, record_no, _loaded_at FROM raw_registry)
WHERE provider_id IS NOT NULL AND provider_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY _loaded_at DESC, record_no DESC) = 1
