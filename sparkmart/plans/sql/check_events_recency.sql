WITH m AS (
    SELECT max(event_timestamp) AS max_event_at FROM raw_events
    WHERE event_timestamp <= TIMESTAMP '2025-01-06 00:00:00'
)
SELECT max_event_at FROM m
WHERE max_event_at IS NULL OR max_event_at < TIMESTAMP '2025-01-06 00:00:00' - INTERVAL 1 DAY
