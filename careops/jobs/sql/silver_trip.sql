-- The punctuality, mileage and calendar parts of each trip.
SELECT raw_id, participant_id, center_id,
    if(place IS NULL, if(transport_type IS NULL, 'UNKNOWN', 'OTHER'), transport_type) AS transport_type,
    ifnull(place, 99) AS transport_type_rank,
    delay AS pickup_delay_minutes,
    date_diff('minute', actual_pickup_time, actual_dropoff_time) AS trip_duration_minutes,
    delay >= -60 AND delay <= 15 AS is_on_time_flag,
    (ifnull(transport_status, 'COMPLETED') IN ('COMPLETED', 'IN_PROGRESS')
        AND (delay > 60 OR delay > 30 AND place <= 2)) IS TRUE AS is_sla_breached_flag,
    if(mileage >= 0, mileage, NULL) AS mileage,
    CASE WHEN mileage >= 30 THEN '30+ MI' WHEN mileage >= 15 THEN '15-30 MI' WHEN mileage >= 5 THEN '5-15 MI'
        WHEN mileage < 5 THEN '<5 MI' ELSE 'UNKNOWN' END AS mileage_band,
    scheduled_pickup_time::DATE AS trip_date, dayofweek(scheduled_pickup_time)::INTEGER AS trip_day_of_week,
    hour(scheduled_pickup_time)::INTEGER AS scheduled_pickup_hour
FROM (
    SELECT *, list_position(
        ['AMBULANCE', 'STRETCHER_VAN', 'WHEELCHAIR_VAN', 'SEDAN', 'RIDESHARE', 'VOLUNTEER'], transport_type) AS place
    FROM current_trips
)
