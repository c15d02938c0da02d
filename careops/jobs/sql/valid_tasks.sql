-- The tasks with a usable duration.
SELECT task_id AS task_instance_id, activity_id AS care_plan_activity_id, template_id AS task_template_id,
    minutes AS actual_duration_minutes, done_at AS performed_at
FROM parsed_tasks
WHERE minutes >= 0
