-- The newest row of each trip.
SELECT transport_id AS raw_id, * REPLACE (
        upper(trim(transport_id, ' ')) AS transport_id,
        upper(trim(participant_id, ' ')) AS participant_id,
        upper(trim(appointment_id, ' ')) AS appointment_id,
        upper(trim(center_id, ' ')) AS center_id,
        upper(trim(transport_type, ' ')) AS transport_type,
        upper(trim(trip_direction, ' ')) AS trip_direction,
        upper(trim(transport_status, ' ')) AS transport_status),
    date_diff('minute', scheduled_pickup_time, actual_pickup_time) AS delay
FROM raw_transportation
WHERE trim(transport_id, ' ') <> '' AND participant_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transport_id ORDER BY _loaded_at DESC, _source_file DESC) = 1
