-- The newest row of each trip, whenever it arrived.
SELECT raw_id, transport_id AS transportation_id, participant_id,
    if(trip_status NOT IN ('SCHEDULED', 'COMPLETED', 'CANCELLED', 'NO_SHOW', 'IN_PROGRESS'),
        'OTHER', ifnull(trip_status, 'UNKNOWN')) AS trip_status,
    scheduled_pickup_time AS ride_date, delay AS pickup_delay_minutes, delay > 15 AS is_late_pickup_flag,
    _loaded_at AS loaded_timestamp
FROM (SELECT *, transport_status AS trip_status FROM current_trips)
