-- The compliance risk of each provider.
SELECT raw_id, provider_id, trim(provider_name, ' ') AS provider_name, center_id,
    if(network_status NOT IN ('IN_NETWORK', 'OUT_OF_NETWORK', 'PREFERRED'),
        'OTHER', ifnull(network_status, 'UNKNOWN')) AS network_status,
    if(days_left >= 0, days_left, NULL) AS days_until_contract_expiry,
    ['ACTIVE', 'EXPIRING_SOON', 'INACTIVE'][grade] AS compliance_status,
    ['LOW', 'MEDIUM', 'HIGH'][grade] AS compliance_risk_level, grade > 1 AS is_compliance_at_risk_flag
FROM (SELECT *, if(running, if(days_left <= 30, 2, 1), 3) AS grade FROM current_providers)
