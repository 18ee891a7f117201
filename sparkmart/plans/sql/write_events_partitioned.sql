SELECT *, event_timestamp::DATE AS event_date FROM raw_events
