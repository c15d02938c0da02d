-- One trip per cleaned id, among the rows that the monthly runs take.
WITH taken AS (
    SELECT *, upper(trim(transport_status, ' ')) AS trip_status,
        if(_source_file < '2023-12', 1, if(_source_file < '2024-01', 2, 3)) AS run_no
    FROM raw_transportation
    WHERE trim(transport_id, ' ') <> '' AND participant_id IS NOT NULL
    QUALIFY coalesce(_loaded_at > max(_loaded_at) OVER (
        ORDER BY run_no RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), true)
)
SELECT DISTINCT ON (transportation_id) upper(trim(transport_id, ' ')) AS transportation_id,
    upper(trim(participant_id, ' ')) AS participant_id, scheduled_pickup_time AS ride_date,
    trim(pickup_address, ' ') AS pickup_location, trim(dropoff_address, ' ') AS dropoff_location,
    if(trip_status NOT IN ('SCHEDULED', 'COMPLETED', 'CANCELLED', 'NO_SHOW', 'IN_PROGRESS'),
        'OTHER', ifnull(trip_status, 'UNKNOWN')) AS trip_status,
    if(trip_status = 'COMPLETED', 1, 0) AS completed_flag
FROM (SELECT DISTINCT ON (transport_id) * FROM taken ORDER BY _loaded_at DESC, _source_file DESC)
ORDER BY ride_date DESC NULLS FIRST, transport_id DESC
