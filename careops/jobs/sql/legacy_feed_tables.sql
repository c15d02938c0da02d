-- All caregiver rows, and the newest row of every other first-generation record.
SELECT kind, id, status, email, regexp_replace(phone, '[^0-9]', '', 'g') AS phone, license_number
FROM (
    SELECT 'participant' AS kind, participant.participant_id AS id, ifnull(participant.status, 'ACTIVE') AS status,
            lower(participant.email) AS email, participant.phone, NULL AS license_number, _loaded_at, record_no
        FROM raw_basic WHERE participant IS NOT NULL
    UNION ALL SELECT 'caregiver', caregiver.caregiver_id, upper(trim(caregiver.status, ' ')), NULL, caregiver.phone,
            NULL, _loaded_at, record_no
        FROM raw_basic WHERE caregiver IS NOT NULL
    UNION ALL SELECT 'visit', clinical_visit.visit_id, ifnull(upper(clinical_visit.status), 'COMPLETED'), NULL, NULL,
            NULL, _loaded_at, record_no
        FROM raw_basic WHERE clinical_visit IS NOT NULL
    UNION ALL SELECT 'provider', provider.provider_id, ifnull(upper(provider.status), 'ACTIVE'), NULL, provider.phone,
            provider.license_number, _loaded_at, record_no
        FROM raw_basic WHERE provider IS NOT NULL
)
QUALIFY kind = 'caregiver' OR row_number() OVER (PARTITION BY kind, id ORDER BY _loaded_at DESC, record_no DESC) = 1
