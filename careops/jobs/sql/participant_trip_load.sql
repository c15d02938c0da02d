-- Trips per participant.
SELECT participant_id, count(*) AS total_trips, count(*) FILTER (transport_status = 'COMPLETED') AS completed_trips,
    count(DISTINCT scheduled_pickup_time) AS active_days,
    if(active_days > 0, count(*) / active_days, NULL) AS trips_per_day
FROM current_trips
GROUP BY participant_id
