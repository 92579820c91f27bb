SELECT
    (row_number() OVER (ORDER BY sum(stock_quantity) DESC, product_id NULLS LAST))::INTEGER
        AS place,
    product_id,
    sum(stock_quantity)::BIGINT AS total_stock
FROM raw_inventory
WHERE stock_quantity IS NOT NULL
GROUP BY product_id
QUALIFY place <= 10
