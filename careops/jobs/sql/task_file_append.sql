-- Every task with its template and center, and the number of the load that brought its file.
SELECT task_id AS task_instance_id, center_id, task_name, minutes AS duration_minutes, done_at AS performed_at,
    _source_file AS source_file,
    dense_rank() OVER (ORDER BY _source_file >= '2023-12', _source_file >= '2024-01')::INTEGER AS load_no
FROM placed_tasks
