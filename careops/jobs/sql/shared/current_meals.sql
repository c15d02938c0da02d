-- The newest row of each meal.
SELECT meal_delivery_id AS raw_id, * REPLACE (
        upper(trim(meal_delivery_id, ' ')) AS meal_delivery_id,
        upper(trim(participant_id, ' ')) AS participant_id,
        upper(trim(center_id, ' ')) AS center_id,
        upper(trim(meal_type, ' ')) AS meal_type,
        upper(trim(dietary_restriction, ' ')) AS dietary_restriction,
        upper(trim(delivery_type, ' ')) AS delivery_type,
        upper(trim(delivery_status, ' ')) AS delivery_status,
        upper(trim(temperature_on_delivery, ' ')) AS temperature_on_delivery,
        upper(trim(participant_acceptance, ' ')) AS participant_acceptance),
    date_diff('hour', meal_date::TIMESTAMP, delivered_at) AS delay
FROM raw_meal_delivery
WHERE meal_delivery_id IS NOT NULL AND participant_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY meal_delivery_id ORDER BY _loaded_at DESC, _source_file DESC) = 1
