-- Each participant with the evidence for a dispenser and the reason for the decision.
SELECT *,
    CASE WHEN cognitive_score BETWEEN 40 AND 65
            THEN if(at_risk, if(supported, 'has_family_support', 'eligible'), 'no_med_risk')
        WHEN cognitive_score IS NOT NULL THEN if(cognitive_score > 65, 'too_high_function', 'invalid_range')
        ELSE 'missing_cognitive' END AS reason
FROM (
    SELECT raw_id, participant_id, cognitive_score, functional_score,
        EXISTS (FROM raw_medication m
            WHERE m.participant_id = p.participant_id AND m.medication_id IS NOT NULL
                AND regexp_matches(lower(drug_class), 'anticoagulant|insulin|opioid')
                AND regexp_matches(lower(frequency), 'daily|twice|every')) AS at_risk,
        EXISTS (FROM raw_registry
            WHERE family_support.participant_id = p.participant_id AND family_support.support_id IS NOT NULL
                AND regexp_full_match(lower(family_support.can_administer_meds), 'yes|y|true|1')) AS supported
    FROM current_participants p LEFT JOIN scores_in_force USING (participant_id)
)
