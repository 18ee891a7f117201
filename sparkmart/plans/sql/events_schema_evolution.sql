SELECT event_id, user_id, event_type, event_timestamp, properties, NULL::VARCHAR AS device_os
FROM raw_events WHERE _loaded_at < TIMESTAMP '2024-10-01 00:00:00'
UNION ALL
SELECT event_id, user_id, event_type, event_timestamp, NULL::VARCHAR,
       CASE WHEN json_valid(properties) THEN json_extract_string(properties, '$.device.os') END
FROM raw_events WHERE _loaded_at >= TIMESTAMP '2024-10-01 00:00:00'
