-- Vital signs per center.
SELECT center_id, count(*) AS total_visits,
    count(vitals_heart_rate + vitals_temperature + vitals_weight_lbs + vitals_o2_saturation) AS complete_vitals,
    count(*) FILTER (abs(vitals_heart_rate::BIGINT - 80) > 20) AS abnormal_hr,
    count(*) FILTER (NOT (vitals_temperature >= 96.8 AND vitals_temperature <= 100.4)) AS abnormal_temp,
    count(*) FILTER (vitals_o2_saturation < 95) AS low_o2,
    round(10000 * complete_vitals / total_visits) / 100 AS vitals_completeness_pct
FROM current_visits
GROUP BY center_id
