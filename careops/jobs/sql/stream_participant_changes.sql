-- The states that differ from the one before, each valid until the next such one.
SELECT participant_id, _loaded_at AS valid_from,
    lead(_loaded_at) OVER (PARTITION BY participant_id ORDER BY _loaded_at) AS valid_to,
    valid_to IS NULL AS is_current, standing.*
FROM (
    SELECT participant_id, _loaded_at, arg_max(struct_pack(program_status, center_id), _source_file) AS standing
    FROM raw_participant
    WHERE participant_id IS NOT NULL
    GROUP BY participant_id, _loaded_at
    QUALIFY standing IS DISTINCT FROM lag(standing) OVER (PARTITION BY participant_id ORDER BY _loaded_at)
)
