SELECT * FROM dated_shipments WHERE delivery_date < shipment_date
