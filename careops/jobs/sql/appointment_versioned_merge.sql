-- The newest version of each appointment that each monthly run takes.
SELECT DISTINCT ON (taken.appointment_id, run_no)
    sha256(appointment_id || strftime(_loaded_at, '||%Y-%m-%d %H:%M:%S.%g')) AS appointment_sk,
    upper(trim(appointment_id, ' ')) AS appointment_id, upper(trim(participant_id, ' ')) AS participant_id,
    if(status IN ('SCHEDULED', 'COMPLETED', 'CANCELLED', 'NO_SHOW'), status, 'UNKNOWN') AS appointment_status,
    scheduled_date, _loaded_at AS loaded_timestamp
FROM (
    SELECT *, upper(trim(appointment_status, ' ')) AS status,
        if(_source_file < '2023-12', 1, if(_source_file < '2024-01', 2, 3)) AS run_no
    FROM raw_appointment
    WHERE appointment_id || participant_id || scheduled_date IS NOT NULL
    QUALIFY coalesce(_loaded_at > max(_loaded_at) OVER (
        ORDER BY run_no RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), true)
) taken
ORDER BY _loaded_at DESC, _source_file DESC
