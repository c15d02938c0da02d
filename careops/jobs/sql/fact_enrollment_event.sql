-- The enrolment state of every participant row.
SELECT participant_id, enrollment_date, disenrollment_date,
    (enrollment_date NOTNULL)::INTEGER AS enrolled_flag, (disenrollment_date NOTNULL)::INTEGER AS disenrolled_flag
FROM raw_participant
WHERE participant_id IS NOT NULL
