-- The sightings that differ from the one before. The snapshot that is made up for sees the files of the next one.
SELECT participant_id, taken_at AS valid_from,
    lead(taken_at) OVER (PARTITION BY participant_id ORDER BY taken_at) AS valid_to,
    program_status, center_id, _loaded_at AS loaded_timestamp
FROM (
    FROM (
        SELECT DISTINCT ON (participant_id, taken_at) *, struct_pack(program_status, center_id, primary_diagnosis,
            preferred_language, disenrollment_date, address_line1, zip_code, phone_number) AS tracked
        FROM raw_participant
        JOIN (
            VALUES (TIMESTAMP '2023-08-01', '2023-12'), (TIMESTAMP '2023-12-01', '2023-12'),
                (TIMESTAMP '2024-01-01', '2024-01'), (TIMESTAMP '2024-02-01', NULL)
        ) AS snapshots (taken_at, cut_off) ON _loaded_at < taken_at AND (_source_file < cut_off) IS NOT FALSE
        WHERE participant_id IS NOT NULL
        ORDER BY _loaded_at DESC, _source_file DESC
    )
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY participant_id ORDER BY taken_at)
)
