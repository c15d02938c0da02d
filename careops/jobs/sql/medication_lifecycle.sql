-- The lifecycle state and refill need of each prescription.
SELECT raw_id, medication_id, participant_id, center_id,
    if(medication_status NOT IN ('ACTIVE', 'DISCONTINUED', 'COMPLETED', 'ON_HOLD', 'CANCELLED', 'EXPIRED'),
        'OTHER', ifnull(medication_status, 'UNKNOWN')) AS medication_status,
    if(running, 'ACTIVE', if(medication_status = 'ACTIVE' AND days_left < 0, 'STALE', 'INACTIVE'))
        AS medication_lifecycle_status,
    if(days_left >= 0, days_left, NULL) AS days_until_expiry,
    refills_remaining = 0 AS is_refills_exhausted_flag,
    refill_due IS TRUE AS is_refill_due_soon_flag,
    (refill_due OR refills_remaining = 0) IS TRUE AS needs_refill_attention_flag
FROM (SELECT *, end_date - DATE '2024-02-01' AS days_left FROM current_medications)
