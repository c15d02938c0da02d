-- The share of participants who qualify.
SELECT count(*) AS total_participants, count(*) FILTER (reason = 'eligible') AS total_candidates,
    round(10000 * total_candidates / nullif(total_participants, 0)) / 100 AS candidate_percentage
FROM dispenser_decisions
