-- The one-row dashboard.
SELECT (SELECT count(DISTINCT [participant_id]) FROM raw_participant) AS total_participants,
    count(*) AS total_appointments,
    (SELECT count(*) FROM raw_meal_delivery) AS total_meals,
    (SELECT count(DISTINCT [visit_id]) FROM raw_clinical_visit) AS total_clinical_visits,
    sum(if(upper(appointment_status) = 'COMPLETED', 1, 0))::BIGINT AS completed_appointments,
    sum(if(upper(appointment_status) = 'CANCELLED', 1, 0))::BIGINT AS cancelled_appointments,
    round(10000 * completed_appointments / total_appointments) / 100 AS overall_completion_rate
FROM raw_appointment
