SELECT event_id, event_timestamp FROM raw_events WHERE event_timestamp > TIMESTAMP '2025-01-06 00:00:00'
