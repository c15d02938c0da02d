-- The newest identity link of each participant and source.
SELECT * REPLACE (
        upper(trim(participant_id, ' ')) AS participant_id,
        upper(trim(source_system, ' ')) AS source_system,
        upper(trim(ehr_id, ' ')) AS ehr_id,
        upper(trim(platform_id, ' ')) AS platform_id)
FROM (SELECT identity_link.*, source_system, record_no, _loaded_at FROM raw_registry WHERE identity_link IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY participant_id, source_system ORDER BY _loaded_at DESC, record_no DESC) = 1
