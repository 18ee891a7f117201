WITH runs AS (SELECT DISTINCT * FROM run_log WHERE node_name IS NULL),
starts AS (SELECT run_id, min(logged_at) AS started_at FROM runs WHERE phase = 'start' GROUP BY run_id),
ends AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC) AS rn
        FROM runs WHERE phase = 'end'
    ) WHERE rn = 1
),
ids AS (SELECT run_id, any_value(target_name) FILTER (WHERE target_name IS NOT NULL) AS target_name FROM runs GROUP BY run_id)
SELECT i.run_id, i.target_name, s.started_at, e.logged_at AS completed_at,
       coalesce(e.status, CASE WHEN e.run_id IS NULL THEN 'incomplete' END) AS status,
       e.models_run, e.models_failed, e.tests_passed, e.tests_failed,
       date_diff('second', s.started_at, e.logged_at)::BIGINT AS duration_seconds
FROM ids i LEFT JOIN starts s ON i.run_id = s.run_id LEFT JOIN ends e ON i.run_id = e.run_id
