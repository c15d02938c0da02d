-- The newest row of each assessment.
SELECT assessment_id AS raw_id, * REPLACE (
        upper(trim(assessment_id, ' ')) AS assessment_id,
        upper(trim(participant_id, ' ')) AS participant_id,
        upper(trim(clinician_id, ' ')) AS clinician_id)
FROM received_assessments
QUALIFY row_number() OVER (PARTITION BY assessment_id ORDER BY _loaded_at DESC, record_no DESC) = 1
