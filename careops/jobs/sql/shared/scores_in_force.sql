-- The latest assessment of each participant id as received.
SELECT DISTINCT ON (participant_id) participant_id, assessment_id, assessment_date, cognitive_score, functional_score
FROM received_assessments
ORDER BY assessment_date DESC NULLS FIRST, _loaded_at DESC, record_no DESC
