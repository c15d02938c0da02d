-- The licence standing and tenure of each caregiver.
SELECT DISTINCT ON (raw_id) raw_id, caregiver_id, center_id, supervisor_id,
    array_to_string([upper(word[1]) || word[2:] FOR word IN regexp_extract_all(
        lower(trim(first_name, ' ')), '(?s)(?:[^\s\pZ[:punct:]]|'')*.?')], '')
        || ' ' || array_to_string([upper(word[1]) || word[2:] FOR word IN regexp_extract_all(
        lower(trim(last_name, ' ')), '(?s)(?:[^\s\pZ[:punct:]]|'')*.?')], '') AS full_name,
    if(caregiver_type NOT IN ('NURSE', 'SOCIAL_WORKER', 'THERAPIST', 'HOME_AIDE', 'PHYSICIAN', 'DIETITIAN', 'DRIVER'),
        'OTHER', ifnull(caregiver_type, 'UNKNOWN')) AS caregiver_type,
    if(employment_status NOT IN ('ACTIVE', 'TERMINATED', 'ON_LEAVE'),
        'OTHER', ifnull(employment_status, 'UNKNOWN')) AS employment_status,
    CASE WHEN days_left >= 30 THEN 'VALID' WHEN days_left >= 0 THEN 'EXPIRING_SOON' WHEN days_left < 0 THEN 'EXPIRED'
        ELSE 'NO_LICENSE' END AS license_status,
    (days_left BETWEEN 0 AND 30) IS TRUE AS is_license_expiring_soon_flag,
    ifnull(termination_date, DATE '2024-02-01') - hire_date AS tenure_days,
    nullif(max_participant_load, 0) IS NULL AS is_capacity_undefined_flag
FROM (SELECT *, license_expiry_date - DATE '2024-02-01' AS days_left FROM received_caregivers)
ORDER BY _loaded_at DESC, record_no DESC
