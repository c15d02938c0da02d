-- Every caregiver row that has an id, cleaned.
SELECT caregiver_id AS raw_id, * REPLACE (
        upper(trim(caregiver_id, ' ')) AS caregiver_id,
        upper(trim(center_id, ' ')) AS center_id,
        upper(trim(supervisor_id, ' ')) AS supervisor_id,
        upper(trim(caregiver_type, ' ')) AS caregiver_type,
        upper(trim(employment_status, ' ')) AS employment_status)
FROM (SELECT caregiver.*, record_no, _loaded_at FROM raw_registry)
WHERE caregiver_id IS NOT NULL
