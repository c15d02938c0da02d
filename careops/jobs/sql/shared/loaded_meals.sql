-- One meal per cleaned id, from the versions that the monthly runs take.
SELECT meal_date, upper(trim(delivery_status, ' ')) AS delivery_status,
    date_diff('hour', meal_date::TIMESTAMP, delivered_at) AS delay
FROM raw_meal_delivery
SEMI JOIN (
    SELECT id AS meal_delivery_id, _loaded_at, _source_file
    FROM offered_rows WHERE dataset = 'meal_delivery' AND is_taken
) USING (meal_delivery_id, _loaded_at, _source_file)
QUALIFY row_number() OVER (
    PARTITION BY upper(trim(meal_delivery_id, ' '))
    ORDER BY _loaded_at DESC, meal_delivery_id DESC, _source_file DESC) = 1
