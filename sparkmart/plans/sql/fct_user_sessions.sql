WITH e AS (
    SELECT event_id, any_value(session_id) AS session_id, any_value(user_id) AS user_id,
           any_value(lower(trim(event_type))) AS event_type, any_value(event_timestamp) AS t,
           any_value(CASE WHEN json_valid(properties) AND json_type(properties) = 'OBJECT' THEN properties END) AS p
    FROM raw_events WHERE event_timestamp <= _loaded_at GROUP BY event_id
),
v AS (
    SELECT *, CASE WHEN json_type(p, '$.page.path') = 'VARCHAR' THEN p ->> '$.page.path' END AS path,
           CASE WHEN json_type(p, '$.utm.campaign') = 'VARCHAR' THEN p ->> '$.utm.campaign' END AS utm
    FROM e
)
SELECT session_id, arg_min(user_id, {'t': t, 'e': event_id}) FILTER (user_id IS NOT NULL) AS user_id,
       min(t) AS started_at, max(t) AS ended_at,
       floor(epoch_us(max(t) - min(t)) / 1000000)::BIGINT AS duration_seconds,
       count(*) AS event_count, count(*) FILTER (event_type = 'page_view') AS page_views,
       count(*) FILTER (event_type = 'product_view') AS product_views,
       count(*) FILTER (event_type = 'add_to_cart') AS add_to_carts,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       arg_min(path, {'t': t, 'e': event_id}) FILTER (path IS NOT NULL) AS landing_page,
       arg_min(utm, {'t': t, 'e': event_id}) FILTER (utm IS NOT NULL) AS campaign
FROM v GROUP BY session_id
