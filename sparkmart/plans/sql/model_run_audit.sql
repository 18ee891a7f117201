WITH e AS (SELECT DISTINCT ON (run_id, node_name, phase) * FROM run_log WHERE node_name IS NOT NULL),
runs AS (
    SELECT run_id, node_name,
           coalesce(max(target_name) FILTER (phase = 'start'), max(target_name) FILTER (phase = 'end')) AS target_name,
           max(logged_at) FILTER (phase = 'start') AS started_at, max(logged_at) FILTER (phase = 'end') AS completed_at,
           CASE WHEN count(*) FILTER (phase = 'end') = 0 THEN 'incomplete' ELSE max(status) FILTER (phase = 'end') END AS status,
           max(rows_affected) FILTER (phase = 'end') AS rows_affected
    FROM e GROUP BY run_id, node_name
),
timed AS (SELECT *, trunc(epoch_us(completed_at - started_at) / 1000000)::BIGINT AS duration_seconds FROM runs),
earlier AS (
    SELECT r.run_id, r.node_name, arg_max({'run': s.run_id, 'n': s.rows_affected, 'd': s.duration_seconds}, {'t': s.started_at, 'r': s.run_id}) AS p
    FROM timed r JOIN timed s ON s.node_name = r.node_name AND s.target_name = r.target_name AND s.status = 'success' AND s.started_at < r.started_at
    GROUP BY r.run_id, r.node_name
)
SELECT timed.*, p.run AS previous_run_id, p.n AS previous_rows, p.d AS previous_seconds FROM timed LEFT JOIN earlier USING (run_id, node_name)
