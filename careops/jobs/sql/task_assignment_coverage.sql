-- Each task checked against every assignment of its participant.
SELECT participant_id, count(*) AS total_tasks, count(*) FILTER (on_duty = 0) AS uncovered_tasks,
    count(*) FILTER (on_duty >= 2) AS shared_tasks, min(done_at::DATE) FILTER (on_duty = 0) AS first_uncovered_date
FROM (
    SELECT participant_id, done_at,
        (SELECT count(DISTINCT caregiver_id) FROM current_assignments
            WHERE participant_id = owners.participant_id
                AND done_at::DATE BETWEEN effective_date AND coalesce(end_date, 'infinity')) AS on_duty
    FROM parsed_tasks JOIN (SELECT DISTINCT activity_id, participant_id FROM plan_activities) owners USING (activity_id)
    WHERE done_at IS NOT NULL AND participant_id IS NOT NULL
)
GROUP BY participant_id
