-- Identity links per participant.
SELECT participant_id, sha256(participant_id) AS unified_identity_sk, max(ehr_id) AS ehr_id,
    max(platform_id) AS platform_id, max(score) AS max_match_confidence_score,
    if(max(score) >= 0.9, 'HIGH_CONFIDENCE', if(max(score) >= 0.7, 'MEDIUM_CONFIDENCE', 'LOW_CONFIDENCE'))
        AS mapping_confidence_level,
    count(ehr_id || platform_id) > 0 AS is_cross_system_link_flag, (max(score) >= 0.8) IS TRUE AS is_strong_match_flag
FROM (SELECT *, match_confidence_score AS score FROM current_links)
GROUP BY participant_id
