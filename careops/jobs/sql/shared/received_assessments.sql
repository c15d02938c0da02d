-- Every assessment row that has its required keys.
SELECT clinical_assessment.*, record_no, _loaded_at FROM raw_registry
WHERE clinical_assessment.assessment_id IS NOT NULL AND clinical_assessment.participant_id IS NOT NULL
