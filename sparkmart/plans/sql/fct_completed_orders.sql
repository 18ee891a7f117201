WITH f AS ({{fct_orders}}), stg_orders AS ({{stg_orders}})
SELECT f.order_id, f.customer_id, f.ordered_at, f.order_total,
       (coalesce(s.discount_cents, 0)::DECIMAL(38,0) / 100)::DOUBLE AS discount_amount,
       CASE WHEN f.order_total IS NOT NULL THEN
           round(f.order_total_cents::DECIMAL(38,0) / 100 - coalesce(s.discount_cents, 0)::DECIMAL(38,0) / 100, 2)::DOUBLE
       END AS net_amount,
       f.customer_order_number
FROM f JOIN stg_orders s ON f.order_id = s.order_id
WHERE f.status_category = 'Completed'
