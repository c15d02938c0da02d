-- The newest version of each visit among those that the monthly runs take.
SELECT * REPLACE (
        upper(trim(participant_id, ' ')) AS participant_id,
        upper(trim(provider_id, ' ')) AS provider_id,
        upper(trim(center_id, ' ')) AS center_id,
        upper(trim(location_type, ' ')) AS location_type)
FROM raw_clinical_visit
SEMI JOIN (
    SELECT id AS visit_id, _loaded_at, _source_file FROM offered_rows WHERE dataset = 'clinical_visit' AND is_taken
) USING (visit_id, _loaded_at, _source_file)
QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY _loaded_at DESC, _source_file DESC) = 1
