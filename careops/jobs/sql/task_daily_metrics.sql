-- Tasks and durations per day.
SELECT done_at::DATE AS task_date, count(*) AS total_tasks, avg(minutes) AS avg_duration, min(minutes) AS min_duration,
    max(minutes) AS max_duration
FROM placed_tasks
GROUP BY ALL
