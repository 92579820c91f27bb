SELECT
    if(is_single, 'SINGLE_ITEM (null qty)', 'MULTI_ITEM') AS item_type,
    sum(lines)::BIGINT AS line_count,
    count(*) AS order_count
FROM (
    SELECT order_id, quantity IS NULL AS is_single, count(*) AS lines
    FROM stg_order_items
    GROUP BY ALL
)
GROUP BY ALL
