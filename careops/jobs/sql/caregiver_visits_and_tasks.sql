-- Visits and credits per caregiver.
SELECT caregiver_id, total_visits, count(task_id) AS total_tasks, avg(minutes) AS avg_task_duration,
    total_tasks / total_visits AS tasks_per_visit
FROM (SELECT caregiver_id, count(*) AS total_visits FROM current_visits GROUP BY ALL)
LEFT JOIN task_credits USING (caregiver_id)
WHERE caregiver_id IS NOT NULL
GROUP BY caregiver_id, total_visits
