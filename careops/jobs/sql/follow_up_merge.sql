-- Follow-ups per participant and center, counted from scratch over the loaded visits.
SELECT participant_id, center_id, count(*) AS total_followups,
    count(*) FILTER (follow_up_required) AS required_followups,
    count(*) FILTER (due < DATE '2024-02-01') AS overdue_followups
FROM (SELECT *, CASE WHEN follow_up_required THEN visit_date::DATE + follow_up_timeframe_days END AS due
    FROM loaded_visits)
GROUP BY ALL
