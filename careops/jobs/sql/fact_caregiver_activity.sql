-- One row per credit.
SELECT sha256(caregiver_id || '||' || task_id) AS caregiver_activity_sk, caregiver_id, task_id AS task_instance_id,
    center_id, done_at AS performed_at, task_template.task_name, task_template.task_category, minutes AS task_minutes,
    (is_active AND ifnull(end_date, 'infinity') >= DATE '2024-02-01') IS TRUE AS is_active_flag,
    minutes > 480 AS is_long_task_flag
FROM task_credits LEFT JOIN raw_catalog ON template_id = task_template.task_template_id
