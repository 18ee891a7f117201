WITH stg_customers AS ({{stg_customers}}),
stg_products AS ({{stg_products}}),
stg_orders AS ({{stg_orders}}),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ordered_at, order_id)
           AS customer_order_number
    FROM stg_orders
)
SELECT o.order_id, o.customer_id, o.product_id,
       c.full_name AS customer_name, c.email AS customer_email,
       c.country_code AS customer_country_code, cc.country_name AS customer_country_name,
       cc.region AS customer_region,
       p.product_name, p.product_category, p.price_amount AS product_unit_price,
       o.quantity, o.order_total_cents, o.order_total, o.status_code,
       s.status_name, s.status_category, s.is_final AS is_status_final,
       o.payment_method_code, pm.payment_method_name,
       pm.payment_category AS payment_method_category,
       o.ordered_at, o.order_date, o.shipped_at, o.delivered_at,
       date_diff('hour', date_trunc('hour', o.ordered_at), date_trunc('hour', o.shipped_at))::BIGINT AS hours_to_ship,
       date_diff('hour', date_trunc('hour', o.shipped_at), date_trunc('hour', o.delivered_at))::BIGINT AS hours_to_deliver,
       date_diff('hour', date_trunc('hour', o.ordered_at), date_trunc('hour', o.delivered_at))::BIGINT AS total_fulfillment_hours,
       o.is_shipped, o.is_delivered,
       o.customer_order_number = 1 AS is_first_order,
       coalesce(s.status_category = 'Completed', false) AS is_completed,
       coalesce(s.status_category = 'Cancelled', false) AS is_cancelled,
       o.customer_order_number::INTEGER AS customer_order_number,
       CASE WHEN s.status_category = 'Completed' THEN o.order_total ELSE 0 END AS net_revenue
FROM numbered o
LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
LEFT JOIN stg_products p ON o.product_id = p.product_id
LEFT JOIN order_status_mapping s ON o.status_code = s.status_code
LEFT JOIN payment_methods pm ON o.payment_method_code = pm.payment_method_code
LEFT JOIN country_codes cc ON c.country_code = cc.country_code
