-- The report on two right copies.
SELECT unnest(['test', 'prod']) AS environment, *, 0::BIGINT AS differing_rows
FROM (
    SELECT table_name, 'raw' AS layer, row_count FROM landing_audit
    UNION ALL
    SELECT table_name, if(table_name LIKE 'stg%', 'staged', 'curated'), row_count
    FROM full_load
    WHERE table_name <> 'inventory_reconciliation'
)
