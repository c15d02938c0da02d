-- Distinct accesses per actor and hour.
SELECT actor_id, date_trunc('hour', event_timestamp) AS hour_start,
    count(DISTINCT (audit_log_id, event_timestamp)) AS accesses,
    min(event_timestamp) AS first_access, max(event_timestamp) AS last_access
FROM audit_events
WHERE is_phi_access AND audit_log_id || actor_id || event_timestamp IS NOT NULL
GROUP BY ALL
