-- Every task with its parsed values and its template.
SELECT task_id, activity_id AS care_plan_activity_id, template_id AS task_template_id,
    minutes AS actual_duration_minutes, done_at AS performed_at, done_at::DATE AS performed_date,
    minutes IS NOT NULL AS is_completed_flag, (minutes >= 0) IS TRUE AS is_valid_duration_flag,
    ifnull(task_name, 'UNKNOWN') AS task_name_clean, ifnull(task_category, 'UNKNOWN') AS task_category_clean
FROM named_tasks
