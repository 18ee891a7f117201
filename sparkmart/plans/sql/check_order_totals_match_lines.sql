WITH stg_orders AS ({{stg_orders}}),
lines AS (SELECT DISTINCT * FROM raw_order_lines),
sums AS (SELECT order_id, sum(line_total_cents)::BIGINT AS lines_total_cents FROM lines GROUP BY order_id)
SELECT o.order_id, o.order_total_cents, s.lines_total_cents
FROM stg_orders o JOIN sums s ON o.order_id = s.order_id
WHERE o.order_total_cents IS NULL OR abs(o.order_total_cents - s.lines_total_cents) > 1
