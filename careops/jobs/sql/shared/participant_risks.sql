-- Each participant's warning signs and risk level.
SELECT participant_id, count(*) AS total_visits,
    count(*) FILTER (location_type IN ('ER', 'HOSPITAL')) AS hospital_visits,
    count(*) FILTER (due < DATE '2024-02-01') AS missed_followups,
    count(*) FILTER (vitals_o2_saturation < 95) AS respiratory_risk,
    count(*) FILTER (60 > vitals_heart_rate OR vitals_heart_rate > 100) AS hr_abnormal_count,
    count(*) FILTER (96.8 > vitals_temperature OR vitals_temperature > 100.4) AS temp_abnormal_count,
    respiratory_risk + hr_abnormal_count + temp_abnormal_count AS total_risk_events,
    if(hospital_visits > 2, 'HIGH_RISK', if(missed_followups > 1, 'MEDIUM_RISK', 'LOW_RISK')) AS risk_level
FROM current_visits
GROUP BY participant_id
