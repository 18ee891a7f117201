WITH stg_orders AS ({{stg_orders}})
SELECT order_id, order_total_cents, discount_cents,
       discount_cents::DOUBLE / order_total_cents::DOUBLE AS discount_ratio
FROM stg_orders
WHERE discount_cents > 0 AND order_total_cents > 0
  AND discount_cents::DOUBLE / order_total_cents::DOUBLE > 0.5
