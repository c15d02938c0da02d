-- All events of each participant, numbered in one window.
SELECT participant_id, row_number() OVER in_order AS event_no, event_type, raw_id, event_time,
    event_time::DATE - lag(event_time::DATE) OVER in_order AS days_since_previous
FROM (
    SELECT participant_id, 'VISIT' AS event_type, raw_id, visit_date AS event_time FROM current_visits
    UNION ALL SELECT participant_id, 'APPOINTMENT', raw_id, scheduled_date FROM current_appointments
    UNION ALL SELECT participant_id, 'PRESCRIPTION', raw_id, prescribed_date FROM current_medications
    UNION ALL SELECT participant_id, 'TRIP', raw_id, scheduled_pickup_time FROM current_trips
    UNION ALL SELECT participant_id, 'MEAL', raw_id, meal_date FROM current_meals
    UNION ALL SELECT participant_id, 'ASSESSMENT', raw_id, assessment_date FROM current_assessments
    UNION ALL SELECT DISTINCT participant_id, 'TASK', task_instance_id,
            CASE WHEN regexp_full_match(performed_at, ' *[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2} *')
                THEN try_strptime(replace(performed_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') END
        FROM raw_task_instance JOIN plan_activities ON activity_id = upper(trim(care_plan_activity_id, ' '))
        WHERE task_instance_id || participant_id IS NOT NULL
)
WINDOW in_order AS (PARTITION BY participant_id ORDER BY event_time NULLS LAST, event_type, raw_id)
