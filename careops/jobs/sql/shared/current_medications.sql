-- The newest row of each prescription, with whether it is running and due for a refill.
SELECT medication_id AS raw_id, * REPLACE (
        upper(trim(medication_id, ' ')) AS medication_id,
        upper(trim(participant_id, ' ')) AS participant_id,
        upper(trim(center_id, ' ')) AS center_id,
        upper(trim(medication_status, ' ')) AS medication_status,
        upper(trim(dea_schedule, ' ')) AS dea_schedule,
        upper(trim(prior_authorization_status, ' ')) AS prior_authorization_status),
    upper(trim(medication_status, ' ')) = 'ACTIVE' AND start_date IS NOT NULL
        AND coalesce(end_date >= DATE '2024-02-01', true) AS running,
    DATE '2024-02-01' - last_refill_date::DATE >= days_supply::BIGINT - 7 AS refill_due
FROM raw_medication
WHERE medication_id IS NOT NULL AND participant_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY medication_id ORDER BY _loaded_at DESC, _source_file DESC) = 1
