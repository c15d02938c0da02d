-- Durations at fixed positions of each center's and category's sorted tasks.
SELECT center_id, task_category, len(sorted) AS task_count, sorted[(50 * task_count + 99) // 100] AS p50_minutes,
    sorted[(90 * task_count + 99) // 100] AS p90_minutes, sorted[(99 * task_count + 99) // 100] AS p99_minutes
FROM (
    SELECT center_id, task_category, list(minutes ORDER BY minutes) AS sorted
    FROM placed_tasks
    WHERE minutes >= 0
    GROUP BY ALL
)
