-- Named tasks with the center of every participant that matches.
SELECT named_tasks.*, center_id
FROM named_tasks
LEFT JOIN plan_activities USING (activity_id)
LEFT JOIN current_participants USING (participant_id)
