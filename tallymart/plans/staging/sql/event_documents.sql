-- The fields of all landed and logged events, and their parsed time. Landed ones have no change_id.
SELECT
    *,
    CASE WHEN event_timestamp SIMILAR TO '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z?'
            AND event_timestamp NOT LIKE '0000%'
        THEN try_cast(left(rtrim(event_timestamp, 'Z'), 26) AS TIMESTAMP) END AS event_time
FROM (
    SELECT
        * EXCLUDE (document),
        document ->> '$.event_id' AS event_id,
        document ->> '$.order_id' AS order_id,
        document ->> '$.event_type' AS event_type,
        document ->> '$.event_timestamp' AS event_timestamp,
        document ->> '$.event_status' AS event_status
    FROM (
        SELECT *, CASE WHEN json_valid(raw) THEN raw END AS document
        FROM (SELECT * FROM event_changes UNION ALL BY NAME SELECT * FROM raw_events_json)
    )
)
