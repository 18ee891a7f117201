SELECT event_id, user_id, session_id, event_type, event_timestamp, properties, _loaded_at
FROM ({{accepted_events}})
