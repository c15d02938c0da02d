-- The countable attributes of each prescription.
SELECT medication_id, participant_id, center_id, upper(trim(medication_name, ' ')) AS medication_name,
    upper(trim(drug_class, ' ')) AS drug_class, medication_status, prescribed_date AS prescribed_day, days_supply,
    is_controlled_substance IS TRUE AS is_controlled_substance, prior_authorization_required IS TRUE AS is_pa_required,
    is_formulary IS TRUE AS is_formulary, refills_remaining = 0 AS is_refill_required_flag, total_cost
FROM current_medications
