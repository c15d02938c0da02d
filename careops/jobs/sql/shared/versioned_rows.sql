-- The id and envelope of every staged row of the feeds in the monthly catch-up.
FROM (
    SELECT 'participant' AS dataset, participant_id AS id, _loaded_at, _source_file FROM raw_participant
    UNION ALL SELECT 'notification', notification_id, _loaded_at, _source_file FROM raw_notification
    UNION ALL SELECT 'clinical_visit', visit_id, _loaded_at, _source_file FROM raw_clinical_visit
        WHERE participant_id IS NOT NULL
    UNION ALL SELECT 'medication', medication_id, _loaded_at, _source_file FROM raw_medication
        WHERE participant_id IS NOT NULL
    UNION ALL SELECT 'meal_delivery', meal_delivery_id, _loaded_at, _source_file FROM raw_meal_delivery
        WHERE participant_id IS NOT NULL
    UNION ALL SELECT 'caregiver_assignment', assignment_id, _loaded_at, _source_file FROM raw_caregiver_assignment
        WHERE caregiver_id IS NOT NULL AND participant_id IS NOT NULL
    UNION ALL SELECT 'caregiver', caregiver.caregiver_id, _loaded_at, _source_file FROM raw_registry
    UNION ALL SELECT 'provider', provider.provider_id, _loaded_at, _source_file FROM raw_registry
        WHERE provider.provider_name IS NOT NULL
    UNION ALL SELECT 'violation', violation.violation_id, _loaded_at, _source_file FROM raw_registry
        WHERE violation.rule_id IS NOT NULL
)
WHERE id IS NOT NULL
