WITH orders_before AS (SELECT * FROM raw_orders WHERE _loaded_at < TIMESTAMP '2024-12-31'),
orders_after AS (SELECT * FROM raw_orders WHERE _loaded_at < TIMESTAMP '2025-01-01'),
lines_before AS (SELECT * FROM raw_order_line_changes WHERE _loaded_at < TIMESTAMP '2024-12-31'),
lines_after AS (SELECT * FROM raw_order_line_changes WHERE _loaded_at < TIMESTAMP '2025-01-01'),
b AS (WITH raw_orders AS (FROM orders_before), raw_order_line_changes AS (FROM lines_before) {{product_revenue}}),
a AS (WITH raw_orders AS (FROM orders_after), raw_order_line_changes AS (FROM lines_after) {{product_revenue}})
SELECT a.*, b.order_date IS NULL OR (a.orders, a.quantity, a.revenue) IS DISTINCT FROM (b.orders, b.quantity, b.revenue) AS is_changed
FROM a LEFT JOIN b ON a.order_date = b.order_date AND a.product_id = b.product_id
