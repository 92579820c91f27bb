SELECT
    ranking,
    (row_number() OVER (
        PARTITION BY ranking
        ORDER BY
            if(ranking = 'CHEAPEST', price, -price),
            product_id NULLS LAST,
            product_name NULLS LAST,
            category NULLS LAST,
            sub_category NULLS LAST
    ))::INTEGER AS place,
    * EXCLUDE (ranking)
FROM (SELECT *, unnest(['MOST_EXPENSIVE', 'CHEAPEST']) AS ranking FROM raw_products)
WHERE price IS NOT NULL
QUALIFY place <= 10
