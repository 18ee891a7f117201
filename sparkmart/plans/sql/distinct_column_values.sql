SELECT DISTINCT lower(trim(event_type, ' ')) AS value FROM raw_events WHERE event_type IS NOT NULL
