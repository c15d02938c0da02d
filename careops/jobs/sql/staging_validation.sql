-- Rows read, kept and dropped per feed. Joined fields are null when any of them is.
SELECT feed, count(*) AS rows_read, count(required) AS rows_kept, count(*) - count(required) AS rows_dropped
FROM (
    SELECT 'participant' AS feed, participant_id AS required FROM raw_participant
    UNION ALL SELECT 'caregiver_assignment', assignment_id || caregiver_id || participant_id
        FROM raw_caregiver_assignment
    UNION ALL SELECT 'task_instance', '' FROM raw_task_instance
    UNION ALL SELECT 'appointment', appointment_id || participant_id || scheduled_date FROM raw_appointment
    UNION ALL SELECT 'clinical_visit', visit_id || participant_id FROM raw_clinical_visit
    UNION ALL SELECT 'medication', medication_id || participant_id FROM raw_medication
    UNION ALL SELECT 'meal_delivery', meal_delivery_id || participant_id FROM raw_meal_delivery
    UNION ALL SELECT 'transportation', transport_id || participant_id FROM raw_transportation
    UNION ALL SELECT 'notification', notification_id FROM raw_notification
    UNION ALL SELECT 'audit_log', '' FROM raw_audit_log
    UNION ALL SELECT 'care_plan_activity', '' FROM raw_registry WHERE care_plan_activity IS NOT NULL
    UNION ALL SELECT 'clinical_assessment', clinical_assessment.assessment_id || clinical_assessment.participant_id
        FROM raw_registry WHERE clinical_assessment IS NOT NULL
    UNION ALL SELECT 'family_support', family_support.support_id || family_support.participant_id
        FROM raw_registry WHERE family_support IS NOT NULL
    UNION ALL SELECT 'identity_link', '' FROM raw_registry WHERE identity_link IS NOT NULL
    UNION ALL SELECT 'caregiver', caregiver.caregiver_id FROM raw_registry WHERE caregiver IS NOT NULL
    UNION ALL SELECT 'provider', provider.provider_id || provider.provider_name
        FROM raw_registry WHERE provider IS NOT NULL
    UNION ALL SELECT 'violation', violation.violation_id || violation.rule_id
        FROM raw_registry WHERE violation IS NOT NULL
    UNION ALL SELECT 'task_template', '' FROM raw_catalog WHERE task_template IS NOT NULL
    UNION ALL SELECT 'governance_rule', governance_rule.rule_id FROM raw_catalog WHERE governance_rule IS NOT NULL
    UNION ALL SELECT 'center', center.center_id FROM raw_catalog WHERE center IS NOT NULL
    UNION ALL SELECT 'service_area', service_area.organization_id || service_area.center_id
        FROM raw_catalog WHERE service_area IS NOT NULL
)
GROUP BY feed
