SELECT
    category,
    sub_category,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT product_id) AS product_count,
    ifnull(sum(quantity), 0)::BIGINT AS quantity,
    ifnull(sum(line_total), 0)::DECIMAL(20, 2) AS line_revenue,
    count(*) FILTER (is_low_stock) AS low_stock_line_count,
    count(*) FILTER (is_overstock) AS overstock_line_count
FROM stg_order_items
JOIN product_members USING (product_id)
GROUP BY ALL
