-- Follow-ups per participant and center.
SELECT participant_id, center_id, count(*) AS total_followups,
    count(*) FILTER (follow_up_required) AS required_followups,
    count(*) FILTER (due < DATE '2024-02-01') AS overdue_followups
FROM current_visits
GROUP BY ALL
