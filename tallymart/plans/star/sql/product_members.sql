-- The product dimension without its keys.
SELECT
    product.*,
    coalesce(sum(stock_quantity), 0)::BIGINT AS total_stock_quantity,
    coalesce(floor(avg(reorder_level) + 0.5), 0)::BIGINT AS avg_reorder_level,
    count(DISTINCT warehouse_id) AS warehouse_count,
    (sum(stock_quantity) <= sum(reorder_level)) IS TRUE AS is_low_stock,
    (sum(stock_quantity) > 3 * sum(reorder_level)) IS TRUE AS is_overstock
FROM unique_products AS product
LEFT JOIN stg_inventory USING (product_id)
GROUP BY ALL
