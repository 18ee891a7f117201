SELECT event_id, user_id, session_id, event_type, event_timestamp, properties, _loaded_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY event_id
        ORDER BY run DESC, event_timestamp DESC, _loaded_at DESC, user_id DESC NULLS LAST,
                 session_id DESC NULLS LAST, event_type DESC NULLS LAST, properties DESC NULLS LAST) AS rn
    FROM ({{accepted_events}})
) WHERE rn = 1
