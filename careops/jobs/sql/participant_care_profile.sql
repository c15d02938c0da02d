-- What each service did for each participant.
SELECT id AS participant_id,
    (SELECT count(*) FROM current_visits WHERE participant_id = id) AS total_visits,
    (SELECT count(*) FROM current_visits WHERE participant_id = id AND location_type IN ('ER', 'HOSPITAL'))
        AS hospital_visits,
    (SELECT max(visit_date) FROM current_visits WHERE participant_id = id) AS last_visit_date,
    (SELECT count(*) FROM current_medications WHERE participant_id = id AND running) AS active_medications,
    (SELECT count(*) FROM current_appointments WHERE participant_id = id AND appointment_status = 'NO_SHOW')
        AS no_show_appointments,
    (SELECT count(*) FROM current_trips WHERE participant_id = id AND transport_status = 'COMPLETED')
        AS completed_trips,
    (SELECT count(*) FROM current_meals WHERE participant_id = id AND delivery_status = 'DELIVERED') AS delivered_meals
FROM (SELECT DISTINCT participant_id AS id FROM current_participants)
