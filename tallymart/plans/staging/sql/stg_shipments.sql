SELECT * EXCLUDE (reason), reason IS NULL AS is_valid, reason AS rejection_reason
FROM (
    SELECT
        parcel.* REPLACE (upper(trim(shipment_status, ' ')) AS shipment_status),
        CASE
            WHEN delivery_date - shipment_date IS NULL THEN 'UNPARSEABLE_DATE'
            WHEN delivery_date - shipment_date < 0 THEN 'DELIVERY_BEFORE_SHIPMENT'
            WHEN shipment_date < last_ordered THEN 'SHIPMENT_BEFORE_ORDER'
        END AS reason
    FROM dated_shipments AS parcel
    LEFT JOIN (SELECT order_id, max(order_date) AS last_ordered FROM stg_orders GROUP BY ALL)
        USING (order_id)
)
