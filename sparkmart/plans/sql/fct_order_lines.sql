WITH stg_orders AS ({{stg_orders}}), stg_products AS ({{stg_products}}),
lines AS (SELECT DISTINCT ON (order_id, line_number) * FROM raw_order_lines),
o AS (
    SELECT s.order_id, s.customer_id, s.order_date, m.status_category
    FROM stg_orders s LEFT JOIN order_status_mapping m ON s.status_code = m.status_code
)
SELECT md5(
           CASE WHEN l.order_id IS NULL THEN '\N' ELSE length(l.order_id::VARCHAR) || ':' || l.order_id::VARCHAR END
           || '|' ||
           CASE WHEN l.line_number IS NULL THEN '\N' ELSE length(l.line_number::VARCHAR) || ':' || l.line_number::VARCHAR END
       ) AS line_key,
       l.order_id, l.line_number, l.product_id, p.product_name, p.product_category,
       o.customer_id, o.order_date, o.status_category, l.quantity,
       round(l.unit_price_cents::DECIMAL(38,0) / 100, 2)::DOUBLE AS unit_price,
       round(l.line_total_cents::DECIMAL(38,0) / 100, 2)::DOUBLE AS line_total,
       coalesce(o.status_category = 'Completed', false) AS is_completed,
       CASE WHEN o.status_category = 'Completed' THEN round(l.line_total_cents::DECIMAL(38,0) / 100, 2)::DOUBLE ELSE 0.0 END
           AS net_line_revenue
FROM lines l JOIN o ON l.order_id = o.order_id
LEFT JOIN stg_products p ON l.product_id = p.product_id
