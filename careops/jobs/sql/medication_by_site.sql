-- Prescribing per center.
SELECT center_id, count(*) AS total_medications, avg(total_cost) AS avg_cost,
    count(*) - count(*) FILTER (is_formulary) AS off_formulary_count,
    count(*) FILTER (is_controlled_substance AND dea_schedule = 'II') AS high_risk_count,
    off_formulary_count / total_medications AS off_formulary_rate
FROM current_medications
GROUP BY center_id
