SELECT
    order_id,
    if(change_type = 'DELETE', 'MISSED_DELETE', 'INVALID_UPDATE') AS cause,
    change_id,
    count(*) AS stale_row_count,
    sum(total_amount)::DECIMAL(20, 2) AS stale_amount
FROM (
    SELECT DISTINCT ON (order_id) order_id, change_id, change_type
    FROM order_changes
    ORDER BY change_id DESC
)
JOIN merge_stg_orders USING (order_id)
WHERE change_type = 'DELETE'
    OR change_type = 'INSERT' AND change_id NOT IN (SELECT change_id FROM valid_order_changes)
GROUP BY ALL
