-- The order dates with at least a twentieth of the orders of the median order's day.
SELECT DISTINCT order_date
FROM (SELECT order_date, count(*) OVER (PARTITION BY order_date) AS that_day FROM stg_orders)
QUALIFY that_day >= median(that_day) OVER () * 0.05
