-- Every care-plan activity row, with cleaned ids.
SELECT upper(trim(care_plan_activity.care_plan_activity_id, ' ')) AS activity_id,
    upper(trim(care_plan_activity.participant_id, ' ')) AS participant_id,
    care_plan_activity.program_year, _loaded_at, record_no, _source_file
FROM raw_registry
WHERE care_plan_activity IS NOT NULL
