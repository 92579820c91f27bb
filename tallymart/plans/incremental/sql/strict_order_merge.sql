-- Each order's latest change decides whether it is valid or not; only a valid one leaves a row.
WITH latest AS (
    SELECT order_id, max(change_id) AS change_id
    FROM order_changes
    WHERE change_type = 'INSERT' OR change_type = 'DELETE' AND NOT is_update
    GROUP BY order_id
)
SELECT * FROM stg_orders ANTI JOIN latest USING (order_id)
UNION ALL BY NAME
SELECT DISTINCT * EXCLUDE (change_id, committed_at, change_type, is_update)
FROM valid_order_changes SEMI JOIN latest USING (order_id, change_id)
WHERE change_type = 'INSERT'
