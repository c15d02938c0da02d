-- Every credit as each monthly run would compute it from all that it sees.
WITH teams AS (
    SELECT DISTINCT ON (run_no, assignment_id) run_no, cut_off, upper(trim(caregiver_id, ' ')) AS caregiver_id,
        upper(trim(participant_id, ' ')) AS participant_id, is_active, end_date
    FROM raw_caregiver_assignment a JOIN monthly_cut_offs ON (_source_file < cut_off) IS NOT FALSE
    WHERE assignment_id || a.caregiver_id || a.participant_id IS NOT NULL
    ORDER BY _loaded_at DESC, _source_file DESC
), homes AS (
    SELECT DISTINCT ON (run_no, p.participant_id) run_no, upper(trim(participant_id, ' ')) AS participant_id,
        upper(trim(center_id, ' ')) AS center_id
    FROM raw_participant p JOIN monthly_cut_offs ON (_source_file < cut_off) IS NOT FALSE
    ORDER BY _loaded_at DESC, _source_file DESC
)
SELECT run_no, cut_off, caregiver_id, center_id, task_id, activity_id, template_id, minutes, done_at,
    is_active, end_date
FROM parsed_tasks t
JOIN plan_activities a USING (activity_id)
JOIN teams USING (participant_id)
LEFT JOIN homes USING (run_no, participant_id)
WHERE (greatest(t._source_file, a._source_file) < cut_off) IS NOT FALSE
