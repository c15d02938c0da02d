-- Trip rows per participant id as received.
SELECT participant_id, count(*) AS total_trips,
    count(*) FILTER (upper(transport_status) = 'COMPLETED') AS completed_trips,
    count(*) FILTER (upper(transport_status) = 'CANCELLED') AS cancelled_trips,
    round(100 * completed_trips / total_trips) / 100 AS completion_rate,
    round(100 * cancelled_trips / total_trips) / 100 AS cancellation_rate,
    min(_loaded_at) AS first_trip_date, max(_loaded_at) AS last_trip_date
FROM raw_transportation
GROUP BY participant_id
