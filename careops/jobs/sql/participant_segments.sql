-- Age, tenure and complexity of each participant.
SELECT raw_id, participant_id, center_id, age AS age_at_load,
    if(age < 65, '55-64', if(age < 75, '65-74', if(age < 85, '75-84', '85+'))) AS age_band,
    if(tenure < 365, '<1Y', if(tenure < 1095, '1-3Y', if(tenure < 1825, '3-5Y', '5Y+'))) AS enrollment_tenure_band,
    if(parts IS NULL OR parts = ['NA'] OR len(parts) > 4, 'HIGH', if(len(parts) > 1, 'MEDIUM', 'LOW'))
        AS complexity_tier,
    ((program_status = 'ACTIVE' OR program_status IS NULL)
        AND (tenure > 90 OR tenure > 60 AND age >= 75 OR tenure > 30 AND age >= 85)) IS TRUE
        AS is_care_review_overdue_flag
FROM (
    SELECT *, (2024 - year(date_of_birth))::INTEGER AS age, DATE '2024-02-01' - enrollment_date AS tenure,
        string_split(trim(secondary_diagnoses, ' '), '|') AS parts
    FROM current_participants
)
