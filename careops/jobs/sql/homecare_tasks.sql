-- Every task with each activity and template that matches.
SELECT task_id AS task_instance_id, activity_id AS care_plan_activity_id, template_id AS task_template_id,
    minutes AS actual_duration_minutes, done_at AS performed_at, program_year, participant_id, task_category, task_name,
    sender AS source_system, received_at AS loaded_at
FROM named_tasks LEFT JOIN plan_activities USING (activity_id)
