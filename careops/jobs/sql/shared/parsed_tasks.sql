-- Every task row, with cleaned ids and its duration and time read from text.
SELECT upper(trim(task_instance_id, ' ')) AS task_id,
    upper(trim(care_plan_activity_id, ' ')) AS activity_id,
    upper(trim(task_template_id, ' ')) AS template_id,
    CASE WHEN regexp_full_match(actual_duration_minutes, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')
        THEN try_cast(round(try_cast(actual_duration_minutes AS DECIMAL(38, 18))) AS INTEGER) END AS minutes,
    CASE WHEN regexp_full_match(performed_at, ' *[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2} *')
        THEN try_strptime(replace(performed_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS done_at,
    upper(trim(source_system, ' ')) AS sender, _loaded_at AS received_at, _source_file
FROM raw_task_instance
