-- Name and region of the known sites.
SELECT *
FROM (VALUES ('W1', 'North Hub', 'NORTH'), ('W2', 'South Hub', 'SOUTH'), ('W3', 'East Hub', 'EAST'))
    AS sites (warehouse_id, warehouse_name, region)
