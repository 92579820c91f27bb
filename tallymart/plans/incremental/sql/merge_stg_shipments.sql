-- Every shipment, changed or not, is judged against the merged orders.
WITH live AS (
    SELECT * EXCLUDE (is_valid, rejection_reason)
    FROM stg_shipments
    ANTI JOIN deciding_shipment_changes USING (shipment_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, committed_at, change_type, is_update)
    FROM deciding_shipment_changes
    WHERE change_type = 'INSERT'
)
SELECT * EXCLUDE (reason), reason IS NULL AS is_valid, reason AS rejection_reason
FROM (
    SELECT
        live.*,
        CASE
            WHEN delivery_date - shipment_date IS NULL THEN 'UNPARSEABLE_DATE'
            WHEN delivery_date - shipment_date < 0 THEN 'DELIVERY_BEFORE_SHIPMENT'
            WHEN shipment_date < last_ordered THEN 'SHIPMENT_BEFORE_ORDER'
        END AS reason
    FROM live
    LEFT JOIN (SELECT order_id, max(order_date) AS last_ordered FROM merge_stg_orders GROUP BY ALL)
        USING (order_id)
)
