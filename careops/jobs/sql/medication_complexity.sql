-- The complexity score of each participant.
SELECT participant_id, drugs AS total_medications, classes AS unique_drug_classes, controlled AS controlled_medications,
    exhausted AS refill_pressure, drugs + classes + controlled + exhausted AS medication_complexity_score,
    supply AS avg_days_supply
FROM (
    SELECT participant_id, count(*) AS drugs, count(DISTINCT upper(trim(drug_class, ' '))) AS classes,
        count(*) FILTER (is_controlled_substance) AS controlled, count(*) FILTER (refills_remaining = 0) AS exhausted,
        avg(days_supply) AS supply
    FROM current_medications
    GROUP BY ALL
)
