-- The weekly credits of each run against those of the run before.
SELECT run_no, caregiver_id, center_id, week_start_date,
    if(tasks_before = 0, 'INSERT', if(tasks_after = 0, 'DELETE', 'UPDATE')) AS change_type, tasks_before, tasks_after
FROM (
    SELECT runs.run_no, caregiver_id, center_id, date_trunc('week', done_at)::DATE AS week_start_date,
        count(task_id) FILTER (seen.run_no < runs.run_no) AS tasks_before,
        count(task_id) FILTER (seen.run_no = runs.run_no) AS tasks_after
    FROM credits_by_run seen JOIN monthly_cut_offs runs ON runs.run_no - seen.run_no IN (0, 1)
    GROUP BY ALL
)
WHERE tasks_before <> tasks_after
