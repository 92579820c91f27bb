SELECT
    product_id,
    sum(stock_quantity)::BIGINT AS total_stock,
    sum(reorder_level)::BIGINT AS total_reorder_level,
    product_id IN (
        SELECT product_id
        FROM stg_inventory
        GROUP BY product_id
        HAVING sum(stock_quantity) <= sum(reorder_level)
    ) AS was_low
FROM merge_stg_inventory
GROUP BY product_id
HAVING total_stock <= total_reorder_level
