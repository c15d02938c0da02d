-- The score bands of each assessment.
SELECT raw_id, assessment_id, participant_id, clinician_id, assessment_date, assessment_date::DATE AS assessment_day,
    cognitive_score, functional_score,
    coalesce(['LOW', 'MODERATE', 'HIGH'][1 + (cognitive_score >= 50)::INT + (cognitive_score >= 80)::INT], 'UNKNOWN')
        AS cognitive_band,
    coalesce(['LOW', 'MODERATE', 'HIGH'][1 + (functional_score >= 50)::INT + (functional_score >= 80)::INT], 'UNKNOWN')
        AS functional_band,
    _loaded_at AS loaded_timestamp
FROM current_assessments
