-- Every access, tested against every assignment.
WITH events AS (
    FROM audit_events
    QUALIFY row_number() OVER (PARTITION BY audit_log_id ORDER BY _loaded_at DESC, _source_file DESC, raw_id DESC) = 1
), judged AS (
    SELECT actor_id AS caregiver_id, participant_id, event_timestamp::DATE AS day, NOT EXISTS (
            FROM current_assignments a
            WHERE a.caregiver_id = e.actor_id AND a.participant_id = e.participant_id
                AND e.event_timestamp::DATE BETWEEN effective_date AND coalesce(end_date, 'infinity')
        ) AS unassigned
    FROM events e
    WHERE is_phi_access AND participant_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT caregiver_id, count(*) AS accesses, count(*) FILTER (unassigned) AS unassigned_accesses,
    count(DISTINCT participant_id) FILTER (unassigned) AS unassigned_participants,
    count(*) FILTER (day > termination_date) AS after_termination_accesses
FROM judged JOIN staff_members USING (caregiver_id)
GROUP BY ALL
