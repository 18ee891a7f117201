SELECT event_id, user_id, event_type, event_timestamp FROM raw_events
WHERE event_timestamp >= TIMESTAMP '2024-12-25 00:00:00' AND event_timestamp <= TIMESTAMP '2025-01-01 00:00:00'
