-- The grade of each identity link.
SELECT sha256(participant_id || '||' || source_system) AS identity_sk, participant_id, source_system, ehr_id,
    platform_id, match_confidence_score,
    if(score >= 0.9, 'HIGH', if(score >= 0.7, 'MEDIUM', 'LOW')) AS match_confidence_level,
    score >= 0.8 AS is_strong_match_flag, (score < 0.7) IS TRUE AS is_low_confidence_flag,
    ehr_id || platform_id IS NOT NULL AS is_cross_system_link_flag,
    if(is_cross_system_link_flag, if(score >= 0.8, 'STRONG_CROSS_SYSTEM_MATCH', 'WEAK_CROSS_SYSTEM_MATCH'),
        'SINGLE_SYSTEM_RECORD') AS identity_link_type
FROM (SELECT *, match_confidence_score AS score FROM current_links)
