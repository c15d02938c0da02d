-- Overlaps from one row per prescription and day.
WITH days AS (
    SELECT participant_id, nullif(upper(trim(drug_class, ' ')), '') AS class,
        start_date + unnest(range(least(end_date, DATE '2024-02-01') - start_date + 1))::INT AS day
    FROM current_medications
    WHERE medication_status IS DISTINCT FROM 'CANCELLED' AND (end_date IS NOT NULL OR medication_status = 'ACTIVE')
)
SELECT participant_id, count(*) AS covered_days, max(taken) AS peak_prescriptions,
    first(day ORDER BY taken DESC, day) AS peak_date, count(*) FILTER (taken > 5) AS days_above_five,
    count(*) FILTER (doubled) AS duplicate_class_days
FROM (
    SELECT participant_id, day, count(*) AS taken, count(class) > count(DISTINCT class) AS doubled
    FROM days GROUP BY ALL
)
GROUP BY ALL
