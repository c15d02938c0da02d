-- Durations per center and category.
SELECT center_id, task_category AS task_type, avg(minutes) AS avg_time, min(minutes) AS min_time,
    max(minutes) AS max_time
FROM placed_tasks
GROUP BY ALL
