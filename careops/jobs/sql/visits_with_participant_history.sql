-- The newest of all participant rows that were loaded by the time of each visit.
SELECT DISTINCT ON (v.raw_id) v.raw_id, v.participant_id, visit_date, p._loaded_at AS known_since,
    upper(trim(p.center_id, ' ')) AS home_center_id, upper(trim(program_status, ' ')) AS status_at_visit,
    (status_at_visit IN ('DISENROLLED', 'DECEASED')) IS TRUE AS is_outside_enrollment_flag
FROM current_visits v
LEFT JOIN raw_participant p ON upper(trim(p.participant_id, ' ')) = v.participant_id AND p._loaded_at <= visit_date
ORDER BY p._loaded_at DESC, p._source_file DESC, p.participant_id DESC
