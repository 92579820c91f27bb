-- The raw shipments with both dates parsed and all else as it came.
SELECT * REPLACE (
    CASE WHEN shipment_date SIMILAR TO '\d{1,2}/\d{1,2}/\d{4}' AND shipment_date NOT LIKE '%/0000'
        THEN try_strptime(shipment_date, '%m/%d/%Y')::DATE END AS shipment_date,
    CASE WHEN delivery_date SIMILAR TO '\d{1,2}/\d{1,2}/\d{4}' AND delivery_date NOT LIKE '%/0000'
        THEN try_strptime(delivery_date, '%m/%d/%Y')::DATE END AS delivery_date
)
FROM raw_shipments
