-- The newest version of each prescription among those that the monthly runs take.
SELECT * REPLACE (upper(trim(participant_id, ' ')) AS participant_id, upper(trim(dea_schedule, ' ')) AS dea_schedule)
FROM raw_medication
SEMI JOIN (
    SELECT id AS medication_id, _loaded_at, _source_file FROM offered_rows WHERE dataset = 'medication' AND is_taken
) USING (medication_id, _loaded_at, _source_file)
QUALIFY row_number() OVER (PARTITION BY medication_id ORDER BY _loaded_at DESC, _source_file DESC) = 1
