WITH v AS (
    SELECT *, _loaded_at::DATE AS run FROM raw_events
    WHERE event_timestamp IS NOT NULL AND event_timestamp <= _loaded_at
),
per_run AS (SELECT run, max(event_timestamp) AS m FROM v GROUP BY run),
prior AS (SELECT run, max(m) OVER (ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM per_run)
SELECT v.* FROM v JOIN prior ON v.run = prior.run WHERE prior.pm IS NULL OR v.event_timestamp > prior.pm
