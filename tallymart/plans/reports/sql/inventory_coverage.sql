SELECT
    count(*) AS inventory_rows,
    count(DISTINCT product_id) AS inventory_distinct_products,
    count(DISTINCT product_id) FILTER (product_id IN (SELECT product_id FROM raw_products))
        AS matched_product_masters
FROM raw_inventory
