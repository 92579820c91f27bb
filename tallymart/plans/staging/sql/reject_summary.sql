SELECT
    entity,
    rejection_reason,
    row_count,
    ((row_count * 20000 + raw_count) // (2 * raw_count) * 0.01)::DECIMAL(5, 2) AS pct
FROM (
    SELECT entity, rejection_reason, count(*) AS row_count FROM quarantine_rejects GROUP BY ALL
    UNION ALL
    SELECT entity, NULL, staged_count FROM staging_load WHERE staged_count > 0
)
JOIN staging_load USING (entity)
