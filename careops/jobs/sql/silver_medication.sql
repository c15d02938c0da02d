-- The authorisation, safety and cost attributes of each prescription.
SELECT raw_id, medication_id, participant_id,
    array_to_string([upper(word[1]) || word[2:] FOR word IN regexp_extract_all(
        lower(trim(medication_name, ' ')), '(?s)(?:[^\s\pZ[:punct:]]|'')*.?')], '') AS medication_name,
    array_to_string([upper(word[1]) || word[2:] FOR word IN regexp_extract_all(
        lower(trim(drug_class, ' ')), '(?s)(?:[^\s\pZ[:punct:]]|'')*.?')], '') AS drug_class,
    if(approval IN ('APPROVED', 'PENDING', 'DENIED', 'NOT_REQUIRED'), approval,
        if(needed IS FALSE, 'NOT_REQUIRED', if(approval IS NULL, 'UNKNOWN', 'OTHER'))) AS prior_authorization_status,
    is_controlled_substance AND dea_schedule = 'II' AS is_high_risk_controlled_flag,
    needed AND approval IN ('PENDING', 'DENIED') AS is_prior_auth_at_risk_flag,
    regexp_matches(adverse_reactions, '[^ ]') IS TRUE AS has_adverse_reactions_flag,
    regexp_matches(contraindications, '[^ ]') IS TRUE AS has_contraindications_flag,
    regexp_matches(interaction_alerts, '[^ ]') IS TRUE AS has_interaction_alerts_flag,
    is_formulary IS DISTINCT FROM true AS is_off_formulary_flag,
    total_cost,
    CASE WHEN total_cost > 500 THEN 'HIGH' WHEN total_cost >= 50 THEN 'MEDIUM' WHEN total_cost <> 0 THEN 'LOW'
        WHEN total_cost = 0 THEN 'ZERO_COST' ELSE 'UNKNOWN' END AS cost_tier
FROM (SELECT *, prior_authorization_status AS approval, prior_authorization_required AS needed FROM current_medications)
