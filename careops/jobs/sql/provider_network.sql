-- Providers per center and type.
SELECT center_id,
    if(provider_type NOT IN ('SPECIALIST', 'HOSPITAL', 'LAB', 'PHARMACY', 'SNF'),
        'OTHER', ifnull(provider_type, 'UNKNOWN')) AS provider_type,
    count(*) AS provider_count, count(*) FILTER (network_status = 'IN_NETWORK') AS in_network_count,
    count(*) FILTER (network_status = 'PREFERRED') AS preferred_count,
    count(*) FILTER (accepts_program_patients) AS accepting_providers,
    count(*) FILTER (running) AS active_providers, avg(running::INTEGER) AS active_provider_ratio
FROM current_providers
GROUP BY ALL
