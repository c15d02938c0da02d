-- Providers per center.
SELECT center_id, count(*) AS total_providers, count(*) FILTER (network_status = 'IN_NETWORK') AS in_network_count,
    count(*) FILTER (network_status = 'PREFERRED') AS preferred_providers,
    count(*) FILTER (accepts_program_patients) AS accepting_providers,
    count(*) FILTER (running) AS active_providers, avg(running::INTEGER) AS active_provider_ratio
FROM current_providers
GROUP BY ALL
