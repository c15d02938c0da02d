-- Visits per provider, center and day.
SELECT provider_id, center_id, visit_date::DATE AS activity_date, count(*) AS daily_visits,
    sum(visit_duration_minutes)::BIGINT AS total_minutes,
    count(*) FILTER (location_type IN ('ER', 'HOSPITAL')) AS high_acuity_visits
FROM current_visits
GROUP BY ALL
