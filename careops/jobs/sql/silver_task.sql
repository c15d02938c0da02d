-- Every task with its template and center.
SELECT task_id AS task_instance_id, activity_id AS care_plan_activity_id, center_id, task_name, task_category,
    minutes AS duration_minutes, done_at AS performed_at
FROM placed_tasks
