SELECT order_date, l.product_id, count(DISTINCT order_id) AS orders, sum(l.quantity)::BIGINT AS quantity, sum(l.quantity * unit_price_cents) / 100 AS revenue
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, line_number ORDER BY updated_at DESC) AS rn FROM raw_order_line_changes) l
JOIN ({{stg_orders}}) o USING (order_id) JOIN order_status_mapping s ON s.status_code = o.status_code
WHERE l.rn = 1 AND NOT is_removed AND status_category = 'Completed' GROUP BY order_date, l.product_id
