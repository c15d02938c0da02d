-- The newest row of each participant.
SELECT participant_id AS raw_id, * REPLACE (
        upper(trim(participant_id, ' ')) AS participant_id,
        upper(trim(center_id, ' ')) AS center_id,
        upper(trim(gender, ' ')) AS gender,
        upper(trim(program_status, ' ')) AS program_status)
FROM raw_participant
WHERE participant_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY participant_id ORDER BY _loaded_at DESC, _source_file DESC) = 1
