SELECT
    category,
    count(*) AS product_count,
    min(price) AS min_price,
    max(price) AS max_price,
    sum(cents) / (count(cents) * 100) AS avg_price,
    quantile_cont(cents, 0.5) / 100 AS median_price
FROM (SELECT *, (price * 100)::BIGINT AS cents FROM raw_products)
GROUP BY category
