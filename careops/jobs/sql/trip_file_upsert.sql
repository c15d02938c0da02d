-- One row per cleaned trip id, from the current record with the latest pickup.
SELECT DISTINCT ON (transport_id) transport_id AS transportation_id, participant_id, scheduled_pickup_time AS ride_date,
    trim(pickup_address, ' ') AS pickup_location, trim(dropoff_address, ' ') AS dropoff_location,
    if(transport_status NOT IN ('SCHEDULED', 'COMPLETED', 'CANCELLED', 'NO_SHOW', 'IN_PROGRESS'),
        'OTHER', ifnull(transport_status, 'UNKNOWN')) AS trip_status,
    (trip_status = 'COMPLETED')::INTEGER AS completed_flag
FROM current_trips
ORDER BY scheduled_pickup_time DESC NULLS FIRST, raw_id DESC
