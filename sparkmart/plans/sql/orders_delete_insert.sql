WITH r AS (SELECT *, _loaded_at::DATE AS run FROM raw_orders),
last AS (SELECT order_id, max(run) AS last_run FROM r WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT r.order_id, r.customer_id, r.product_id, r.quantity, r.status_code, r.payment_method_code,
       r.order_total_cents, r.discount_cents, r.ordered_at, r.shipped_at, r.delivered_at, r.updated_at, r._loaded_at
FROM r LEFT JOIN last ON r.order_id = last.order_id
WHERE r.order_id IS NULL OR r.run = last.last_run
