-- Credits per caregiver, center and week.
SELECT caregiver_id, center_id, date_trunc('week', done_at)::DATE AS week_start_date, count(task_id) AS weekly_tasks,
    sum(minutes)::BIGINT AS weekly_task_minutes
FROM task_credits
GROUP BY ALL
