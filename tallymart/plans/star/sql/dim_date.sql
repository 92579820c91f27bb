SELECT
    calendar_days.*,
    count(order_id) AS order_count,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
FROM calendar_days
LEFT JOIN unique_orders ON order_date = full_date
GROUP BY ALL
