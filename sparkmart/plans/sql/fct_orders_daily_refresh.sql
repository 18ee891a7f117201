WITH orders_before AS (SELECT * FROM raw_orders WHERE _loaded_at < TIMESTAMP '2024-12-31'),
orders_after AS (SELECT * FROM raw_orders WHERE _loaded_at < TIMESTAMP '2025-01-01'),
b AS ({{fct_orders|raw_orders=orders_before}}),
a AS ({{fct_orders|raw_orders=orders_after}})
SELECT a.*, CASE WHEN b.order_id IS NULL THEN 'inserted' WHEN a IS DISTINCT FROM b THEN 'updated' ELSE 'unchanged' END AS change
FROM a LEFT JOIN b ON a.order_id = b.order_id
