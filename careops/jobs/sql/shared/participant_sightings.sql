-- Each participant as each snapshot sees them.
SELECT DISTINCT ON (participant_id, taken_at) *
FROM raw_participant JOIN snapshot_times ON _loaded_at < taken_at
WHERE participant_id IS NOT NULL
ORDER BY _loaded_at DESC, _source_file DESC
