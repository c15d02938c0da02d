-- The newest row of each caregiver assignment.
SELECT assignment_id AS raw_id, * REPLACE (
        upper(trim(assignment_id, ' ')) AS assignment_id,
        upper(trim(caregiver_id, ' ')) AS caregiver_id,
        upper(trim(participant_id, ' ')) AS participant_id,
        upper(trim(assignment_type, ' ')) AS assignment_type)
FROM raw_caregiver_assignment
WHERE assignment_id IS NOT NULL AND caregiver_id IS NOT NULL AND participant_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY assignment_id ORDER BY _loaded_at DESC, _source_file DESC) = 1
