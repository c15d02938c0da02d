-- Each series of readings, with the largest drop taken over all pairs of them.
WITH series AS (
    SELECT *, row_number() OVER course AS place, assessment_date::DATE - min(assessment_date::DATE) OVER course AS day
    FROM (
        SELECT participant_id, raw_id, assessment_date, unnest(['cognitive', 'functional']) AS score_type,
            unnest([cognitive_score, functional_score]) AS score
        FROM current_assessments
    )
    WHERE assessment_date IS NOT NULL AND isfinite(score)
    WINDOW course AS (PARTITION BY participant_id, score_type ORDER BY assessment_date, raw_id)
), drops AS (
    SELECT participant_id, score_type, max(earlier.score - later.score) AS largest_drop
    FROM series earlier JOIN series later USING (participant_id, score_type)
    WHERE earlier.place <= later.place
    GROUP BY ALL
)
SELECT participant_id, score_type, count(*) AS readings, arg_min(score, place) AS first_score,
    arg_max(score, place) AS latest_score, largest_drop,
    CASE WHEN max(day) > 0
        THEN if(abs(365 * regr_slope(score, day)) < 0.000001, 0, 365 * regr_slope(score, day)) END AS slope_per_year,
    ['DECLINED', 'STABLE', 'IMPROVED'][2 + sign((latest_score >= 50)::INT + (latest_score >= 80)::INT
        - (first_score >= 50)::INT - (first_score >= 80)::INT)] AS band_trend
FROM series JOIN drops USING (participant_id, score_type)
GROUP BY participant_id, score_type, largest_drop
