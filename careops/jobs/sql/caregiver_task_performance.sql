-- Credits per caregiver and center.
SELECT caregiver_id, center_id, count(task_id) AS total_tasks, sum(minutes)::BIGINT AS total_task_minutes,
    avg(minutes) AS avg_task_minutes, count(*) FILTER (minutes > 480) AS long_tasks_count,
    if(total_tasks > 0, sum(minutes) / total_tasks, NULL) AS avg_minutes_per_task,
    if(total_tasks > 0, long_tasks_count / total_tasks, NULL) AS long_task_rate
FROM task_credits
GROUP BY caregiver_id, center_id
