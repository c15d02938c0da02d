-- Every staged row of the incrementally loaded feeds, with its monthly run and whether that run takes it.
SELECT *, if(_source_file < '2023-12', 1, if(_source_file < '2024-01', 2, 3)) AS first_run,
    coalesce(_loaded_at > max(_loaded_at) OVER (
        PARTITION BY dataset ORDER BY first_run RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), true) AS is_taken
FROM (
    SELECT 'participant' AS dataset, participant_id AS id, _loaded_at, _source_file FROM raw_participant
    UNION ALL BY NAME SELECT 'notification' AS dataset, notification_id AS id, _loaded_at, _source_file
        FROM raw_notification
    UNION ALL BY NAME SELECT 'appointment' AS dataset, appointment_id AS id, _loaded_at, _source_file
        FROM raw_appointment WHERE participant_id IS NOT NULL AND scheduled_date IS NOT NULL
    UNION ALL BY NAME SELECT 'caregiver_assignment' AS dataset, assignment_id AS id, _loaded_at, _source_file
        FROM raw_caregiver_assignment WHERE caregiver_id IS NOT NULL AND participant_id IS NOT NULL
    UNION ALL BY NAME SELECT 'clinical_visit' AS dataset, visit_id AS id, _loaded_at, _source_file,
            upper(trim(participant_id, ' ')) AS visitor, upper(trim(location_type, ' ')) AS place
        FROM raw_clinical_visit WHERE participant_id IS NOT NULL
    UNION ALL BY NAME SELECT 'medication' AS dataset, medication_id AS id, _loaded_at, _source_file, total_cost
        FROM raw_medication WHERE participant_id IS NOT NULL
    UNION ALL BY NAME SELECT 'meal_delivery' AS dataset, meal_delivery_id AS id, _loaded_at, _source_file
        FROM raw_meal_delivery WHERE participant_id IS NOT NULL
    UNION ALL BY NAME SELECT 'transportation' AS dataset, transport_id AS id, _loaded_at, _source_file
        FROM raw_transportation WHERE participant_id IS NOT NULL AND trim(transport_id, ' ') <> ''
    UNION ALL BY NAME SELECT 'caregiver' AS dataset, caregiver.caregiver_id AS id, _loaded_at, _source_file, record_no
        FROM raw_registry
    UNION ALL BY NAME SELECT 'provider' AS dataset, provider.provider_id AS id, _loaded_at, _source_file, record_no
        FROM raw_registry WHERE provider.provider_name IS NOT NULL
    UNION ALL BY NAME SELECT 'violation' AS dataset, violation.violation_id AS id, _loaded_at, _source_file, record_no
        FROM raw_registry WHERE violation.rule_id IS NOT NULL
)
WHERE id IS NOT NULL
