-- Credits per center from the later of the two runs that saw the center.
WITH early_assignments AS (
    SELECT DISTINCT ON (assignment_id) upper(trim(caregiver_id, ' ')) AS caregiver_id,
        upper(trim(participant_id, ' ')) AS participant_id
    FROM raw_caregiver_assignment
    WHERE _source_file < '2023-06' AND assignment_id || caregiver_id || participant_id IS NOT NULL
    ORDER BY _loaded_at DESC, _source_file DESC
), early_participants AS (
    SELECT DISTINCT ON (p.participant_id) upper(trim(participant_id, ' ')) AS participant_id,
        upper(trim(center_id, ' ')) AS center_id
    FROM raw_participant p
    WHERE _source_file < '2023-06'
    ORDER BY _loaded_at DESC, _source_file DESC
)
SELECT center_id, count(DISTINCT caregiver_id) AS total_caregivers, count(task_id) AS total_tasks,
    sum(minutes)::BIGINT AS total_task_minutes, last_run
FROM (
    SELECT 1 AS last_run, center_id, caregiver_id, task_id, minutes
    FROM (FROM parsed_tasks WHERE _source_file < '2023-06')
    JOIN (FROM plan_activities WHERE _source_file < '2023-06') USING (activity_id)
    JOIN early_assignments USING (participant_id)
    LEFT JOIN early_participants USING (participant_id)
    UNION ALL
    SELECT 2, center_id, caregiver_id, task_id, minutes FROM task_credits
)
GROUP BY center_id, last_run
QUALIFY last_run = max(last_run) OVER (PARTITION BY center_id)
