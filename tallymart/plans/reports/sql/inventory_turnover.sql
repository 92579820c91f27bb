SELECT
    product_id,
    category,
    total_stock_quantity,
    ifnull(sum(quantity), 0)::BIGINT AS units_ordered,
    units_ordered / nullif(total_stock_quantity, 0) AS turnover
FROM product_members
LEFT JOIN stg_order_items USING (product_id)
GROUP BY product_id, category, total_stock_quantity
