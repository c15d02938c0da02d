-- The keys, diagnosis chapter and list sizes of each visit.
SELECT raw_id, visit_id, participant_id, provider_id, caregiver_id, center_id, visit_date, visit_duration_minutes,
    upper(trim(primary_diagnosis_code, ' ')) AS primary_diagnosis_code,
    coalesce(chapter, if(primary_diagnosis_code IS NULL, 'UNKNOWN', 'OTHER')) AS primary_diagnosis_chapter,
    coalesce(len(string_split(secondary_diagnosis_codes, '|')), 0)::INTEGER AS secondary_diagnosis_count,
    coalesce(len(string_split(procedures_performed, '|')), 0)::INTEGER AS procedure_count,
    procedure_count > 0 AS has_procedures_flag
FROM current_visits
LEFT JOIN (
    VALUES ('A', 'INFECTIOUS_PARASITIC'), ('B', 'INFECTIOUS_PARASITIC'), ('C', 'NEOPLASMS'), ('D', 'BLOOD_IMMUNE'),
        ('E', 'ENDOCRINE_METABOLIC'), ('F', 'MENTAL_BEHAVIORAL'), ('G', 'NERVOUS_SYSTEM'), ('H', 'EYE_EAR'),
        ('I', 'CIRCULATORY'), ('J', 'RESPIRATORY'), ('K', 'DIGESTIVE'), ('L', 'SKIN'), ('M', 'MUSCULOSKELETAL'),
        ('N', 'GENITOURINARY'), ('Z', 'FACTORS_HEALTH_STATUS')
) chapters(letter, chapter) ON letter = primary_diagnosis_code[1]
