-- Credits per caregiver, center and day.
SELECT caregiver_id, center_id, done_at::DATE AS activity_date, count(task_id) AS daily_tasks,
    sum(minutes)::BIGINT AS daily_task_minutes
FROM task_credits
GROUP BY ALL
