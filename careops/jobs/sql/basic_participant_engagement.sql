-- Services used by each participant id as received.
SELECT *, total_appointments + total_transport_trips + total_meals AS total_services_used,
    if(total_services_used < 5, 'LOW', if(total_services_used < 10, 'MEDIUM', 'HIGH')) AS engagement_level
FROM (
    SELECT id AS participant_id,
        (SELECT count(DISTINCT appointment_id) FROM raw_appointment WHERE participant_id = id) AS total_appointments,
        EXISTS (FROM raw_transportation WHERE participant_id = id)::BIGINT AS total_transport_trips,
        EXISTS (FROM raw_meal_delivery WHERE participant_id = id)::BIGINT AS total_meals
    FROM (SELECT DISTINCT participant_id AS id FROM raw_participant)
)
