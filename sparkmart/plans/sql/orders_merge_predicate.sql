WITH c AS (SELECT *, lead(run) OVER (PARTITION BY order_id ORDER BY run) AS next_run FROM ({{chosen_orders}}))
SELECT order_id, customer_id, product_id, quantity, status_code, payment_method_code, order_total_cents,
       discount_cents, ordered_at, shipped_at, delivered_at, updated_at, _loaded_at
FROM c
WHERE next_run IS NULL OR updated_at < (next_run - INTERVAL 30 DAY)::TIMESTAMP
