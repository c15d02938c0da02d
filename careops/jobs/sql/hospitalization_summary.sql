-- Participants per risk level.
SELECT count(*) AS total_participants, count(*) FILTER (risk_level = 'HIGH_RISK') AS high_risk,
    count(*) FILTER (risk_level = 'MEDIUM_RISK') AS medium_risk, count(*) FILTER (risk_level = 'LOW_RISK') AS low_risk
FROM participant_risks
