-- The running prescriptions of each participant.
SELECT participant_id, count(*) AS total_active_medications,
    if(count(*) > 10, 'LARGE', if(count(*) > 5, 'MEDIUM', 'SMALL')) AS recommended_dispenser_size,
    if(count(*) FILTER (is_controlled_substance AND dea_schedule = 'II') > 0
        OR count(*) FILTER (regexp_matches(interaction_alerts, '[^ ]')) > 2, 'HIGH', 'NORMAL') AS medication_risk_level,
    count(*) FILTER (refill_due OR refills_remaining = 0) AS medications_needing_refill_count,
    count(*) FILTER (prior_authorization_required AND prior_authorization_status IN ('PENDING', 'DENIED'))
        AS prior_auth_risk_count,
    sum(total_cost)::DECIMAL(28, 2) AS total_medication_cost, avg(total_cost) AS avg_medication_cost
FROM current_medications
WHERE running
GROUP BY participant_id
