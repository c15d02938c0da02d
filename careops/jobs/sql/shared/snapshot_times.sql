-- The quarterly snapshots.
SELECT unnest(generate_series(TIMESTAMP '2023-05-01', TIMESTAMP '2024-02-01', INTERVAL 3 MONTH)) AS taken_at
