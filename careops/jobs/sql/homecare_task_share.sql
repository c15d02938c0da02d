-- Minutes per programme year and category, against the year's total.
SELECT program_year, task_category, sum(minutes)::BIGINT AS total_minutes,
    (sum(sum(minutes)) OVER (PARTITION BY program_year))::BIGINT AS grand_total_minutes,
    CASE WHEN grand_total_minutes <> 0 THEN 100 * total_minutes / grand_total_minutes END AS pct_of_total_minutes,
    if(task_category = 'MEDICATION_ASSISTANCE', 'medication', 'other') AS category_group
FROM named_tasks JOIN plan_activities USING (activity_id)
WHERE program_year IS NOT NULL
GROUP BY program_year, task_category
