-- Loads from one row per assignment and day.
WITH days AS (
    SELECT caregiver_id, participant_id,
        effective_date + unnest(range(least(end_date, DATE '2024-02-01') - effective_date + 1))::INT AS day
    FROM current_assignments
), loads AS (
    SELECT caregiver_id, day, count(DISTINCT participant_id) AS people FROM days GROUP BY ALL
)
SELECT caregiver_id, center_id, max_participant_load,
    coalesce(max(people) FILTER (day = DATE '2024-02-01'), 0) AS current_load, coalesce(max(people), 0) AS peak_load,
    first(day ORDER BY people DESC, day) AS peak_date,
    CASE WHEN max_participant_load > 0 THEN count(*) FILTER (people > max_participant_load) END AS days_over_capacity
FROM staff_members LEFT JOIN loads USING (caregiver_id)
GROUP BY caregiver_id, center_id, max_participant_load
