WITH summary AS ({{run_audit_summary}})
SELECT started_at::DATE AS run_date, count(*) AS runs,
       avg(duration_seconds / 60.0) AS avg_minutes,
       count(*) FILTER (WHERE status IN ('error', 'incomplete')) AS failed_runs,
       coalesce(sum(tests_failed), 0)::BIGINT AS tests_failed
FROM summary
WHERE started_at >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 30 DAY
  AND started_at < TIMESTAMP '2025-01-01 00:00:00'
GROUP BY 1
