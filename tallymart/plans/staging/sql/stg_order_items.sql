-- Amounts are shared out in whole cents, which rounds exactly once.
WITH picked AS (
    SELECT
        *,
        ('0x' || md5(order_item_id)[:8])::BIGINT % (SELECT nullif(count(*), 0) FROM unique_products)
            AS product_number
    FROM order_item_sequence
),
priced AS (
    SELECT
        *,
        (total_amount * 100)::HUGEINT * (price * 100)::HUGEINT AS part,
        nullif(sum(price * 100) OVER (PARTITION BY order_id), 0)::HUGEINT AS whole
    FROM picked
    JOIN numbered_products USING (product_number)
)
SELECT
    order_item_id,
    order_id,
    product_id,
    if(line_count > 1, 1, NULL) AS quantity,
    price AS unit_price,
    try_cast(
        (quantity * sign(part * whole) * ((2 * abs(part) + abs(whole)) // (2 * abs(whole))))
            ::DECIMAL(30, 0) * 0.01
        AS DECIMAL(10, 2)
    ) AS line_total
FROM priced
