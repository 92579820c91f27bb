SELECT
    product_id,
    ifnull(earlier, 0)::BIGINT AS stock_before,
    ifnull(later, 0)::BIGINT AS stock_after
FROM (
    SELECT product_id FROM inventory_changes WHERE product_id IS NOT NULL
    UNION
    SELECT product_id FROM stg_inventory SEMI JOIN inventory_changes USING (inventory_id)
)
LEFT JOIN (SELECT product_id, sum(stock_quantity) AS earlier FROM stg_inventory GROUP BY ALL)
    USING (product_id)
LEFT JOIN (SELECT product_id, sum(stock_quantity) AS later FROM merge_stg_inventory GROUP BY ALL)
    USING (product_id)
