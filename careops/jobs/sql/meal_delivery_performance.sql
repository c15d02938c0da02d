-- Meals per date.
SELECT meal_date AS delivery_date, count(*) AS total_deliveries,
    count(*) FILTER (delivery_status = 'DELIVERED') AS delivered_count, avg(delay) AS avg_delay,
    count(*) FILTER (delay > 2) AS late_deliveries,
    delivered_count / count(*) AS delivery_success_rate, late_deliveries / count(*) AS late_delivery_rate
FROM distinct_meals
GROUP BY meal_date
