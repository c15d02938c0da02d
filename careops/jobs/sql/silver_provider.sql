-- The network standing and contract terms of each provider.
SELECT raw_id, provider_id,
    if(provider_subtype NOT IN (
            'CARDIOLOGY', 'ORTHOPEDICS', 'DIALYSIS', 'NEUROLOGY', 'ONCOLOGY', 'RADIOLOGY', 'PRIMARY_CARE'),
        'OTHER', ifnull(provider_subtype, 'UNKNOWN')) AS provider_subtype,
    network_status = 'IN_NETWORK' AS is_in_network_flag, network_status = 'PREFERRED' AS is_preferred_flag,
    contract_end_date - contract_start_date AS contract_duration_days,
    (days_left BETWEEN 0 AND 30) IS TRUE AS is_contract_expiring_soon_flag,
    accepts_telehealth IS TRUE AS accepts_telehealth_flag,
    is_preferred_flag AND accepts_program_patients IS TRUE AND ifnull(days_left, 0) >= 0 AS is_preferred_active_flag
FROM current_providers
