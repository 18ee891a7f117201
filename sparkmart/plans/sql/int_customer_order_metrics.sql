WITH stg_orders AS ({{stg_orders}})
SELECT customer_id, count(*) AS order_count,
       (sum(order_total_cents)::DECIMAL(38,0) / 100)::DOUBLE AS total_amount,
       (avg(order_total_cents::DECIMAL(38,0)) / 100)::DOUBLE AS avg_amount,
       min(ordered_at) AS first_order_at, max(ordered_at) AS last_order_at,
       (max(ordered_at)::DATE - min(ordered_at)::DATE)::INTEGER AS lifespan_days
FROM stg_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
