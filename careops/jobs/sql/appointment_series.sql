-- Every series walked down from its first appointment, one link at a time.
WITH RECURSIVE bookings AS MATERIALIZED (
    SELECT DISTINCT ON (appointment_id) appointment_id AS id, parent_appointment_id AS parent
    FROM current_appointments
    ORDER BY _loaded_at DESC, _source_file DESC, raw_id DESC
), series AS (
    SELECT id, id AS series_id, 0 AS depth FROM bookings ANTI JOIN bookings known ON known.id = bookings.parent
    UNION ALL
    SELECT bookings.id, series_id, depth + 1 FROM series JOIN bookings ON parent = series.id
)
SELECT id AS appointment_id, series_id, depth, series_size, series_id IS NULL AS reaches_cycle
FROM bookings LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY series_id) AS series_size FROM series) USING (id)
