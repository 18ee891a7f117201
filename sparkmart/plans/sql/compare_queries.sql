WITH good AS (
    SELECT DISTINCT ON (event_id) event_id, user_id, event_timestamp FROM raw_events
    WHERE event_timestamp IS NOT NULL AND event_timestamp <= _loaded_at
      AND (properties IS NULL OR (json_valid(properties) AND json_type(properties::JSON) = 'OBJECT'))
),
ca AS (SELECT event_id, user_id, event_timestamp, count(*) AS n FROM raw_events GROUP BY ALL),
cb AS (SELECT event_id, user_id, event_timestamp, count(*) AS n FROM good GROUP BY ALL),
j AS (
    SELECT coalesce(ca.n, 0) AS na, coalesce(cb.n, 0) AS nb
    FROM ca FULL JOIN cb ON ca.event_id IS NOT DISTINCT FROM cb.event_id
        AND ca.user_id IS NOT DISTINCT FROM cb.user_id AND ca.event_timestamp IS NOT DISTINCT FROM cb.event_timestamp
)
SELECT coalesce(sum(least(na, nb)), 0)::BIGINT AS in_both,
       coalesce(sum(na - least(na, nb)), 0)::BIGINT AS only_a,
       coalesce(sum(nb - least(na, nb)), 0)::BIGINT AS only_b
FROM j
