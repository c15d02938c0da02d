-- The kinds of delivery that occur.
SELECT DISTINCT
    if(delivery_status NOT IN ('DELIVERED', 'NOT_DELIVERED', 'REFUSED', 'PARTIAL'),
        'OTHER', ifnull(delivery_status, 'UNKNOWN')) AS delivery_status,
    if(delivery_type NOT IN ('HOME_DELIVERY', 'CENTER_SERVED', 'FAMILY_PROVIDED'),
        'OTHER', ifnull(delivery_type, 'UNKNOWN')) AS delivery_type,
    delivery_status = 'DELIVERED' OR delivery_type = 'CENTER_SERVED' AS is_delivery_compliant_flag
FROM current_meals
