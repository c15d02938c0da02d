-- The first visit on or after each assessment's day, searched among all visits.
SELECT *, first_visit_date::DATE - assessment_day AS days_to_first_visit,
    first_visit_date IS NULL AS no_follow_up_visit_flag, (days_to_first_visit > 7) IS TRUE AS delayed_visit_flag
FROM (
    SELECT raw_id, assessment_id, participant_id, assessment_date::DATE AS assessment_day,
        (SELECT min(visit_date) FROM current_visits
            WHERE participant_id = a.participant_id AND visit_date::DATE >= a.assessment_date::DATE) AS first_visit_date
    FROM current_assessments a
)
