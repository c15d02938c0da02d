-- The validated participant master.
SELECT raw_id, participant_id, center_id,
    array_to_string([upper(word[1]) || word[2:] FOR word IN regexp_extract_all(
        lower(trim(first_name, ' ')), '(?s)(?:[^\s\pZ[:punct:]]|'')*.?')], '') AS first_name,
    array_to_string([upper(word[1]) || word[2:] FOR word IN regexp_extract_all(
        lower(trim(last_name, ' ')), '(?s)(?:[^\s\pZ[:punct:]]|'')*.?')], '') AS last_name,
    if(date_of_birth BETWEEN DATE '1900-01-02' AND DATE '2024-02-01', date_of_birth, NULL) AS date_of_birth,
    if(gender NOT IN ('MALE', 'FEMALE', 'NON_BINARY'),
        'OTHER', ifnull(gender, 'UNKNOWN')) AS gender,
    if(program_status NOT IN ('ACTIVE', 'DISENROLLED', 'DECEASED', 'ON_LEAVE'),
        'OTHER', ifnull(program_status, 'UNKNOWN')) AS program_status,
    disenrollment_date - enrollment_date AS enrollment_duration_days,
    if(trim(secondary_diagnoses, ' ') <> '', len(string_split(secondary_diagnoses, '|')), 0)::INTEGER
        AS secondary_diagnosis_count,
    (trim(medicare_id, ' ') <> '' AND trim(medicaid_id, ' ') <> '') IS TRUE AS is_dual_eligible_flag,
    nullif(regexp_extract(zip_code, '^ *(\d{5}|\d{5}-\d{4}) *$', 1), '') AS zip_code,
    trim(zip_code, ' ')[:5] AS zip5,
    regexp_replace(phone_number, '\D', '', 'g') AS phone_number
FROM current_participants
