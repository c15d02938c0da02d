-- The keys and outcomes of one meal per cleaned id.
SELECT sha256(meal_delivery_id || strftime(_loaded_at, '||%Y-%m-%d %H:%M:%S.%g')) AS meal_delivery_sk,
    meal_delivery_id AS delivery_id, participant_id, meal_date AS delivery_date,
    if(delivery_status = 'DELIVERED', 1, 0) AS delivered_flag,
    (delivery_status = 'REFUSED') IS TRUE AS is_refused_flag,
    (delivery_status = 'DELIVERED' OR delivery_type = 'CENTER_SERVED') IS TRUE AS is_delivery_compliant_flag,
    (participant_acceptance = 'ACCEPTED') IS TRUE AS is_accepted_flag
FROM distinct_meals
