-- Prescriptions per center and drug class.
SELECT center_id, upper(trim(drug_class, ' ')) AS drug_class, count(*) AS total_prescriptions,
    avg(days_supply) AS avg_days_supply, count(*) FILTER (is_controlled_substance) AS controlled_count,
    count(*) FILTER (refills_remaining = 0) AS refill_needed_count
FROM current_medications
GROUP BY ALL
