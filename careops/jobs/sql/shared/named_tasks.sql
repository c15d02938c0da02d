-- Parsed tasks with every template that matches.
SELECT parsed_tasks.*, task_template.task_name, task_template.task_category
FROM parsed_tasks LEFT JOIN raw_catalog ON template_id = task_template.task_template_id
