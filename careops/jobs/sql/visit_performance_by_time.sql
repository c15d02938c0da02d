-- Visits per center and exact time.
SELECT center_id, visit_date, count(*) AS total_visits, avg(visit_duration_minutes) AS avg_visit_duration,
    count(*) FILTER (visit_duration_minutes > 60) AS long_visit_count,
    count(*) FILTER (follow_up_required) AS follow_up_count, follow_up_count / total_visits AS follow_up_rate
FROM current_visits
GROUP BY center_id, visit_date
