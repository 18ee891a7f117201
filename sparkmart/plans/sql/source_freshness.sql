WITH m AS (
    SELECT 'raw_orders' AS source_name, max(_loaded_at) AS max_loaded_at, 12 AS warn_h, 24 AS error_h
    FROM raw_orders WHERE _loaded_at <= TIMESTAMP '2025-01-06 00:00:00'
    UNION ALL
    SELECT 'raw_events', max(_loaded_at), 1, 6
    FROM raw_events WHERE _loaded_at <= TIMESTAMP '2025-01-06 00:00:00'
),
a AS (
    SELECT *, floor(epoch(TIMESTAMP '2025-01-06 00:00:00') - epoch(max_loaded_at)) AS age FROM m
)
SELECT source_name, max_loaded_at, TIMESTAMP '2025-01-06 00:00:00' AS snapshotted_at,
       age::BIGINT AS age_in_seconds,
       CASE WHEN max_loaded_at IS NULL OR age > error_h * 3600 THEN 'error'
            WHEN age > warn_h * 3600 THEN 'warn' ELSE 'pass' END AS status
FROM a
