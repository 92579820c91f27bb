SELECT
    region,
    customer_segment,
    is_weekend,
    count(*) AS order_count,
    count(DISTINCT known.customer_id) AS customer_count,
    sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM unique_orders
LEFT JOIN customer_members AS known USING (customer_id)
LEFT JOIN calendar_days ON full_date = order_date
GROUP BY ALL
