-- Each credit as the last run that had its caregiver and task computed it.
SELECT caregiver_id, task_id AS task_instance_id, center_id, done_at AS performed_at, task_template.task_name,
    minutes AS task_minutes, (is_active AND ifnull(end_date, 'infinity') >= DATE '2024-02-01') IS TRUE AS is_active_flag
FROM credits_by_run
LEFT JOIN (
    SELECT run_no, task_template, task_template.task_template_id AS template_id
    FROM raw_catalog JOIN monthly_cut_offs ON (_source_file < cut_off) IS NOT FALSE
) USING (run_no, template_id)
QUALIFY run_no = max(run_no) OVER (PARTITION BY activity_id, template_id, caregiver_id || '||' || task_id)
