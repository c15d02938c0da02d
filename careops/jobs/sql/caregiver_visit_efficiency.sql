-- Visits per caregiver.
SELECT caregiver_id, count(*) AS total_visits, sum(visit_duration_minutes)::BIGINT AS total_visit_minutes,
    avg(visit_duration_minutes) AS avg_visit_minutes, total_visit_minutes / count(*) AS avg_time_per_visit
FROM current_visits
GROUP BY caregiver_id
HAVING caregiver_id IS NOT NULL
