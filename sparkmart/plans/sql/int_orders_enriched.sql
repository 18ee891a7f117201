WITH stg_orders AS ({{stg_orders}}), stg_customers AS ({{stg_customers}}),
payments AS (SELECT DISTINCT ON (payment_id) * FROM raw_payments)
SELECT o.order_id, o.customer_id, o.ordered_at, o.order_total, o.status_code,
       c.full_name AS customer_name, c.email AS customer_email, c.created_at AS customer_created_at,
       p.payment_id, upper(trim(p.payment_method_code, ' ')) AS payment_method_code, p.paid_at,
       lower(trim(p.payment_status, ' ')) AS payment_status,
       date_diff('hour', date_trunc('hour', o.ordered_at), date_trunc('hour', p.paid_at))::BIGINT AS hours_to_payment,
       coalesce(o.ordered_at = c.created_at, false) AS is_first_order
FROM stg_orders o
LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
LEFT JOIN payments p ON o.order_id = p.order_id
