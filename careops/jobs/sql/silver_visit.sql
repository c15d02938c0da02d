-- The flags of each visit.
SELECT raw_id, visit_id, participant_id, center_id,
    if(visit_type NOT IN ('ASSESSMENT', 'FOLLOW_UP', 'URGENT', 'SPECIALIST', 'ROUTINE', 'TELEHEALTH'),
        'OTHER', ifnull(visit_type, 'UNKNOWN')) AS visit_type,
    if(location_type NOT IN ('CENTER', 'HOME', 'ER', 'HOSPITAL', 'TELEHEALTH'),
        'OTHER', ifnull(location_type, 'UNKNOWN')) AS location_type,
    location_type = 'ER' OR location_type = 'HOSPITAL' AS is_high_acuity_location_flag,
    vitals_heart_rate < 60 OR vitals_heart_rate > 100 AS is_heart_rate_abnormal_flag,
    NOT (vitals_temperature >= 96.8 AND vitals_temperature <= 100.4) AS is_temperature_abnormal_flag,
    (vitals_o2_saturation < 95) IS TRUE AS is_o2_low_flag,
    vitals_heart_rate + vitals_temperature + vitals_weight_lbs + vitals_o2_saturation IS NOT NULL
        AS is_vitals_complete_flag,
    (visit_duration_minutes > 60) IS TRUE AS is_long_visit_flag,
    due AS follow_up_due_date,
    (due < DATE '2024-02-01') IS TRUE AS is_follow_up_overdue_flag
FROM current_visits
