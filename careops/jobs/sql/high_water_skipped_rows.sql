-- Per delivery, the visit rows that are not newer than everything delivered before.
SELECT delivery, high_water, count(*) AS rows_offered,
    count(*) FILTER (high_water IS NULL OR _loaded_at > high_water) AS rows_taken,
    count(*) FILTER (_loaded_at <= high_water) AS rows_skipped,
    min(_loaded_at) FILTER (_loaded_at <= high_water) AS oldest_skipped
FROM (
    SELECT _source_file[:10] AS delivery, _loaded_at,
        max(_loaded_at) OVER (ORDER BY _source_file[:10] RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS high_water
    FROM raw_clinical_visit
    WHERE visit_id IS NOT NULL AND participant_id IS NOT NULL
)
GROUP BY ALL
