WITH r AS (SELECT *, event_timestamp::DATE AS event_date, _loaded_at::DATE AS run FROM raw_events),
last AS (SELECT event_date, max(run) AS last_run FROM r GROUP BY event_date)
SELECT r.event_id, r.user_id, r.session_id, r.event_type, r.event_timestamp, r.properties, r._loaded_at, r.event_date
FROM r JOIN last ON r.event_date IS NOT DISTINCT FROM last.event_date
WHERE r.run = last.last_run
