-- The newest row of each visit, with the day on which its follow-up is due.
SELECT visit_id AS raw_id, * REPLACE (
        upper(trim(visit_id, ' ')) AS visit_id,
        upper(trim(participant_id, ' ')) AS participant_id,
        upper(trim(provider_id, ' ')) AS provider_id,
        upper(trim(caregiver_id, ' ')) AS caregiver_id,
        upper(trim(center_id, ' ')) AS center_id,
        upper(trim(visit_type, ' ')) AS visit_type,
        upper(trim(location_type, ' ')) AS location_type),
    CASE WHEN follow_up_required THEN visit_date::DATE + follow_up_timeframe_days END AS due
FROM raw_clinical_visit
WHERE visit_id IS NOT NULL AND participant_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY _loaded_at DESC, _source_file DESC) = 1
