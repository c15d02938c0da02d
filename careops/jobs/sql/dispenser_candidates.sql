-- The decision and priority of each participant.
SELECT raw_id, participant_id, cognitive_score, functional_score, at_risk::INTEGER AS has_high_risk_timed_med,
    supported::INTEGER AS can_administer_meds, (reason = 'eligible')::INTEGER AS eligible_flag,
    if(cognitive_score <= 55, 'high_priority',
        if(cognitive_score >= 56 AND cognitive_score <= 70, 'medium_priority', 'low_priority')) AS priority_band,
    reason AS decision_reason
FROM dispenser_decisions
