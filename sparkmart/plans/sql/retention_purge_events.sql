SELECT * FROM raw_events
WHERE event_timestamp IS NULL OR event_timestamp >= TIMESTAMP '2025-01-06 00:00:00' - INTERVAL 90 DAY
