SELECT is_valid, rejection_reason, count(*) AS shipment_count
FROM stg_shipments
GROUP BY ALL
