-- How each reference between feeds resolves.
WITH pointers AS (
    SELECT 'task_instance' AS dataset, 'care_plan_activity_id' AS column_name, care_plan_activity_id AS id
        FROM raw_task_instance
    UNION ALL SELECT 'task_instance', 'task_template_id', task_template_id FROM raw_task_instance
    UNION ALL SELECT 'clinical_visit', 'participant_id', participant_id FROM raw_clinical_visit
    UNION ALL SELECT 'clinical_visit', 'appointment_id', appointment_id FROM raw_clinical_visit
    UNION ALL SELECT 'medication', 'provider_id', provider_id FROM raw_medication
    UNION ALL SELECT 'transportation', 'appointment_id', appointment_id FROM raw_transportation
    UNION ALL SELECT 'caregiver_assignment', 'caregiver_id', caregiver_id FROM raw_caregiver_assignment
    UNION ALL SELECT 'violation', 'rule_id', violation.rule_id FROM raw_registry WHERE violation IS NOT NULL
), parents AS (
    SELECT 'participant_id' AS name, participant_id AS own_id FROM raw_participant
    UNION ALL SELECT 'appointment_id', appointment_id FROM raw_appointment
    UNION ALL SELECT 'care_plan_activity_id', care_plan_activity.care_plan_activity_id FROM raw_registry
    UNION ALL SELECT 'provider_id', provider.provider_id FROM raw_registry
    UNION ALL SELECT 'caregiver_id', caregiver.caregiver_id FROM raw_registry
    UNION ALL SELECT 'task_template_id', task_template.task_template_id FROM raw_catalog
    UNION ALL SELECT 'rule_id', governance_rule.rule_id FROM raw_catalog
)
SELECT dataset, column_name, count(*) FILTER (id IS NULL) AS null_rows, count(*) FILTER (exact) AS exact_rows,
    count(*) FILTER (loose AND NOT exact) AS cleaned_rows, count(id) FILTER (NOT loose) AS orphan_rows
FROM (
    SELECT *, EXISTS (FROM parents WHERE name = column_name AND own_id = id) AS exact,
        EXISTS (FROM parents WHERE name = column_name AND upper(trim(own_id, ' ')) = upper(trim(id, ' '))) AS loose
    FROM pointers
)
GROUP BY ALL
