-- The sightings that differ from the one before, each valid until the next such one.
WITH sightings AS (
    SELECT DISTINCT ON (caregiver_id, taken_at) * REPLACE (
        if(employment_status NOT IN ('ACTIVE', 'TERMINATED', 'ON_LEAVE'),
            'OTHER', ifnull(employment_status, 'UNKNOWN')) AS employment_status),
        (license_expiry_date < taken_at) IS TRUE AS is_license_expired_flag
    FROM received_caregivers JOIN snapshot_times ON _loaded_at < taken_at
    ORDER BY _loaded_at DESC, record_no DESC
)
SELECT caregiver_id, taken_at AS valid_from,
    lead(taken_at) OVER (PARTITION BY caregiver_id ORDER BY taken_at) AS valid_to, valid_to IS NULL AS is_current,
    sha256(caregiver_id) AS caregiver_sk,
    sha256(caregiver_id || '||' || sha256(caregiver_id || strftime(taken_at, '||%Y-%m-%dT%H:%M:%S'))) AS caregiver_hk,
    tracked.*, hire_date
FROM (
    SELECT caregiver_id, taken_at, hire_date, struct_pack(employment_status, center_id, supervisor_id,
        license_expiry_date, is_license_expired_flag, max_participant_load) AS tracked
    FROM sightings
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY caregiver_id ORDER BY taken_at)
)
