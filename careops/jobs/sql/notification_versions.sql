-- The newest version of each notification that each monthly run takes. That of the last such run is current.
SELECT id AS raw_id, _loaded_at AS loaded_timestamp, sent_at, read_at,
    (sent_at ISNULL AND scheduled_send_at < TIMESTAMP '2024-02-01') IS TRUE AS is_stuck_flag,
    first_run = max(first_run) OVER (PARTITION BY id) AS is_current
FROM offered_rows JOIN (SELECT notification_id AS id, * FROM raw_notification) USING (id, _loaded_at, _source_file)
WHERE dataset = 'notification' AND is_taken
QUALIFY row_number() OVER (PARTITION BY id, first_run ORDER BY _loaded_at DESC, _source_file DESC) = 1
