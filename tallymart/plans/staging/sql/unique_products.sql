-- The greatest staged row of each product.
SELECT DISTINCT ON (product_id) *
FROM stg_products
WHERE product_id IS NOT NULL
ORDER BY ALL DESC NULLS LAST
