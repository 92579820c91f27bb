SELECT product_id, price, row_number() OVER (ORDER BY product_id) - 1 AS product_number
FROM unique_products
