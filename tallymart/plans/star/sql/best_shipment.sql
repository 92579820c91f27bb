SELECT DISTINCT ON (order_id) *
FROM stg_shipments
WHERE order_id IS NOT NULL
ORDER BY
    NOT is_valid,
    shipment_date NULLS LAST,
    shipment_id NULLS LAST,
    warehouse_id NULLS LAST,
    delivery_date NULLS LAST,
    shipment_status NULLS LAST
