-- Every combination of a task and an assignment of its participant.
SELECT caregiver_id, center_id, task_id, template_id, minutes, done_at, is_active, end_date
FROM parsed_tasks
JOIN plan_activities USING (activity_id)
JOIN current_assignments USING (participant_id)
LEFT JOIN current_participants USING (participant_id)
