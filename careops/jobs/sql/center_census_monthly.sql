-- The census from one row per participant and enrolled day.
WITH people AS (
    FROM current_participants
    QUALIFY row_number() OVER (PARTITION BY participant_id ORDER BY _loaded_at DESC, _source_file DESC, raw_id DESC) = 1
), days AS (
    SELECT participant_id, center_id, enrollment_date, disenrollment_date,
        enrollment_date + unnest(range(least(disenrollment_date, DATE '2024-01-31') - enrollment_date + 1))::INT AS day
    FROM people
), acute AS (
    SELECT participant_id, visit_date::DATE AS day, count(*) AS visits
    FROM current_visits WHERE location_type IN ('ER', 'HOSPITAL') GROUP BY ALL
)
SELECT center_id, date_trunc('month', day)::DATE AS census_month, count(DISTINCT participant_id) AS participants,
    count(*) AS enrolled_days, count(*) FILTER (day = enrollment_date) AS enrollments,
    count(*) FILTER (day = disenrollment_date) AS disenrollments, coalesce(sum(visits), 0)::BIGINT AS acute_visits,
    1000 * acute_visits / enrolled_days AS acute_visits_per_1000_days
FROM days LEFT JOIN acute USING (participant_id, day)
GROUP BY center_id, census_month
