-- Service areas summed up per center.
SELECT center_id, max(enrollment_capacity) AS enrollment_capacity, max(enrolled_count) AS enrolled_count,
    max(points) / 10000 AS utilization_rate, max(fullness) AS capacity_status,
    max(CASE WHEN quality_rating < 2.5 THEN 'BELOW_AVERAGE' WHEN quality_rating < 3.5 THEN 'AVERAGE'
        WHEN quality_rating < 4.5 THEN 'GOOD' WHEN quality_rating >= 4.5 THEN 'EXCELLENT' ELSE 'UNRATED' END)
        AS quality_rating_tier,
    avg(quality_rating) AS avg_quality_rating,
    bool_or(cms_overdue) AS is_cms_audit_overdue_flag, bool_or(state_overdue) AS is_state_audit_overdue_flag
FROM current_areas
GROUP BY center_id
