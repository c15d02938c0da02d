-- The next visit after each one that requires a follow-up, searched among all visits.
SELECT *,
    if(next_visit_date IS NULL, if(follow_up_due_date < DATE '2024-02-01', 'OVERDUE', 'PENDING'),
        if(next_visit_date::DATE > follow_up_due_date, 'LATE', 'MET')) AS outcome
FROM (
    SELECT raw_id, participant_id, due AS follow_up_due_date,
        (SELECT min(visit_date) FROM current_visits
            WHERE participant_id = v.participant_id AND visit_date > v.visit_date) AS next_visit_date
    FROM current_visits v
    WHERE due IS NOT NULL
)
