-- The outcome and lateness of each meal.
SELECT raw_id, meal_delivery_id, participant_id,
    if(delivery_type NOT IN ('HOME_DELIVERY', 'CENTER_SERVED', 'FAMILY_PROVIDED'),
        'OTHER', ifnull(delivery_type, 'UNKNOWN')) AS delivery_type,
    if(delivery_status NOT IN ('DELIVERED', 'NOT_DELIVERED', 'REFUSED', 'PARTIAL'),
        'OTHER', ifnull(delivery_status, 'UNKNOWN')) AS delivery_status,
    if(participant_acceptance NOT IN ('ACCEPTED', 'REFUSED', 'PARTIAL'),
        'OTHER', ifnull(participant_acceptance, 'UNKNOWN')) AS participant_acceptance,
    if(temperature_on_delivery NOT IN ('HOT', 'COLD', 'AMBIENT'),
        'OTHER', ifnull(temperature_on_delivery, 'UNKNOWN')) AS temperature_on_delivery,
    delivery_status = 'DELIVERED' OR delivery_type = 'CENTER_SERVED' AS is_delivery_compliant_flag,
    delay AS hours_after_meal_date,
    (delivered_at >= meal_date + INTERVAL 3 HOUR) IS TRUE AS is_late_delivery_flag,
    (temperature_on_delivery IN ('HOT', 'COLD', 'AMBIENT')) IS FALSE AS is_temperature_noncompliant_flag,
    vendor_id IS NOT NULL AS is_vendor_delivery_flag
FROM current_meals
