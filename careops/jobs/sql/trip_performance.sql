-- Trips per scheduled pickup time.
SELECT scheduled_pickup_time AS ride_date, count(*) AS total_trips,
    count(*) FILTER (transport_status = 'COMPLETED') AS completed_trips,
    count(*) FILTER (transport_status = 'CANCELLED') AS cancelled_trips, completed_trips / count(*) AS completion_rate
FROM current_trips
GROUP BY ride_date
HAVING ride_date IS NOT NULL
