-- Failures of each feed check.
WITH present AS (
    SELECT 'audit_log' AS dataset, 'audit_log_id' AS column_name, audit_log_id AS cell FROM raw_audit_log
    UNION ALL SELECT 'audit_log', 'event_timestamp', event_timestamp::VARCHAR FROM raw_audit_log
    UNION ALL SELECT 'care_plan_activity', 'care_plan_activity_id', activity_id FROM plan_activities
    UNION ALL SELECT 'care_plan_activity', 'participant_id', participant_id FROM plan_activities
    UNION ALL SELECT 'clinical_assessment', 'assessment_date', assessment_date::VARCHAR FROM received_assessments
    UNION ALL SELECT 'center', 'center_name', center.center_name FROM raw_catalog WHERE center.center_id IS NOT NULL
    UNION ALL SELECT 'task_instance', 'task_instance_id', task_id FROM parsed_tasks
    UNION ALL SELECT 'task_instance', 'care_plan_activity_id', activity_id FROM parsed_tasks
    UNION ALL SELECT 'task_instance', 'task_template_id', template_id FROM parsed_tasks
), once AS (
    SELECT 'clinical_assessment' AS dataset, 'assessment_id' AS column_name, assessment_id AS cell
        FROM received_assessments
    UNION ALL SELECT 'family_support', 'support_id', family_support.support_id
        FROM raw_registry WHERE family_support.participant_id IS NOT NULL
    UNION ALL SELECT 'task_template', 'task_template_id', task_template.task_template_id FROM raw_catalog
    UNION ALL SELECT 'center', 'center_id', upper(trim(center.center_id, ' ')) FROM raw_catalog
    UNION ALL SELECT 'task_instance', 'task_instance_id', task_id FROM parsed_tasks
    UNION ALL SELECT 'care_plan_activity', 'care_plan_activity_id', activity_id FROM plan_activities
    UNION ALL SELECT 'clinical_visit', 'visit_id', visit_id FROM current_visits
    UNION ALL SELECT 'medication', 'medication_id', medication_id FROM current_medications
)
SELECT *, failures = 0 AS passed
FROM (
    SELECT dataset, column_name, 'not_null' AS check_name, count(*) - count(cell) AS failures FROM present GROUP BY ALL
    UNION ALL
    SELECT dataset, column_name, 'unique', count(cell) FILTER (times > 1)
    FROM (SELECT *, count(*) AS times FROM once GROUP BY ALL)
    GROUP BY ALL
)
