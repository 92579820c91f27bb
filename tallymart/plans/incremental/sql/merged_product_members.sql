-- The product dimension after the upsert, without its keys.
WITH extracted AS (
    SELECT DISTINCT ON (product_id)
        product_id, trim(COLUMNS(['product_name', 'category', 'sub_category']), ' '), price
    FROM raw_products_next
    WHERE product_id IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
),
differing AS (
    SELECT
        extracted.*,
        coalesce(sum(stock_quantity), 0)::BIGINT AS total_stock_quantity,
        coalesce(floor(avg(reorder_level) + 0.5), 0)::BIGINT AS avg_reorder_level,
        count(DISTINCT warehouse_id) AS warehouse_count,
        (sum(stock_quantity) <= sum(reorder_level)) IS TRUE AS is_low_stock,
        (sum(stock_quantity) > 3 * sum(reorder_level)) IS TRUE AS is_overstock
    FROM extracted
    LEFT JOIN merge_stg_inventory USING (product_id)
    GROUP BY ALL
    EXCEPT
    SELECT * FROM product_members
)
SELECT
    *,
    if(product_id IN (SELECT product_id FROM product_members), 'UPDATED', 'INSERTED')
        AS merge_action
FROM differing
UNION ALL
SELECT *, 'UNCHANGED' FROM product_members ANTI JOIN differing USING (product_id)
