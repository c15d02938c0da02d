-- Spending and risky drugs per participant.
SELECT participant_id, count(*) AS total_medications, sum(total_cost)::DECIMAL(28, 2) AS total_cost,
    avg(total_cost) AS avg_cost,
    count(*) FILTER (total_cost > 500) AS high_cost_meds, high_cost_meds / count(*) AS high_cost_rate,
    count(*) FILTER (is_controlled_substance) AS controlled_med_count,
    count(*) FILTER (is_controlled_substance AND dea_schedule = 'II') AS high_risk_controlled_count,
    count(*) FILTER (regexp_matches(interaction_alerts, '[^ ]')) AS interaction_alerts_count,
    count(*) FILTER (regexp_matches(adverse_reactions, '[^ ]')) AS adverse_reactions_count,
    controlled_med_count / count(*) AS controlled_med_rate, high_risk_controlled_count / count(*) AS high_risk_med_rate
FROM current_medications
GROUP BY participant_id
