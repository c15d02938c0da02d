-- The state and length of each assignment.
SELECT raw_id, assignment_id, caregiver_id, participant_id,
    if(assignment_type NOT IN ('PRIMARY', 'BACKUP', 'SPECIALIST'),
        'OTHER', ifnull(assignment_type, 'UNKNOWN')) AS assignment_type,
    assignment_type = 'PRIMARY' AS is_primary_flag,
    (is_active AND ifnull(end_date, 'infinity') >= DATE '2024-02-01') IS TRUE AS is_active_flag,
    (end_date < DATE '2024-02-01') IS TRUE AS is_expired_flag,
    ifnull(end_date, DATE '2024-02-01') - effective_date AS assignment_duration_days,
    (assignment_duration_days > 365) IS TRUE AS is_long_term_assignment_flag
FROM current_assignments
