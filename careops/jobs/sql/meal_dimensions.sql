-- The kinds of meal that occur.
SELECT DISTINCT
    if(meal_type NOT IN ('BREAKFAST', 'LUNCH', 'DINNER', 'SNACK'),
        'OTHER', ifnull(meal_type, 'UNKNOWN')) AS meal_type,
    if(dietary_restriction NOT IN (
            'LOW_SODIUM', 'DIABETIC', 'PUREED', 'KOSHER', 'HALAL', 'VEGETARIAN', 'VEGAN', 'RENAL', 'LOW_FAT'),
        'OTHER', ifnull(dietary_restriction, 'NO_RESTRICTION')) AS dietary_restriction,
    CASE WHEN calorie_count > 900 THEN 'HIGH' WHEN calorie_count >= 400 THEN 'NORMAL'
        WHEN calorie_count >= 200 THEN 'LOW' WHEN calorie_count < 200 THEN 'VERY_LOW' ELSE 'UNKNOWN' END
        AS calorie_range,
    dietary_restriction IN ('PUREED', 'RENAL', 'DIABETIC', 'LOW_SODIUM') AS is_clinical_dietary_need_flag
FROM current_meals
