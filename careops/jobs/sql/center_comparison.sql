-- Centers ranked within their organisation.
SELECT organization_id, center_id, avg(points) / 10000 AS utilization_rate, avg(quality_rating) AS avg_quality_rating,
    count(*) AS record_count,
    (rank() OVER (PARTITION BY organization_id ORDER BY avg(points) DESC NULLS FIRST))::INTEGER AS utilization_rank
FROM current_areas
GROUP BY organization_id, center_id
