-- One meal per cleaned id.
SELECT DISTINCT ON (meal_delivery_id) * FROM current_meals ORDER BY _loaded_at DESC, raw_id DESC
