-- The newest version of each prescription among those that the monthly runs take, judged today.
SELECT DISTINCT ON (medication_id) medication_id AS raw_id, upper(trim(participant_id, ' ')) AS participant_id,
    date_trunc('month', _loaded_at)::DATE AS load_month,
    (upper(trim(medication_status, ' ')) = 'ACTIVE' AND start_date NOTNULL
        AND ifnull(end_date, 'infinity') >= DATE '2024-02-01') IS TRUE AS is_currently_active_flag,
    (DATE '2024-02-01' - last_refill_date::DATE >= days_supply::BIGINT - 7) IS TRUE AS is_refill_due_soon_flag,
    CASE WHEN end_date >= DATE '2024-02-01' THEN end_date - DATE '2024-02-01' END AS days_until_expiry
FROM raw_medication
SEMI JOIN (
    SELECT id AS medication_id, _loaded_at, _source_file FROM offered_rows WHERE dataset = 'medication' AND is_taken
) USING (medication_id, _loaded_at, _source_file)
ORDER BY _loaded_at DESC, _source_file DESC
