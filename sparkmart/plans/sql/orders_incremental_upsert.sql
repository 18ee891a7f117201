SELECT order_id, customer_id, product_id, quantity, status_code, payment_method_code, order_total_cents,
       discount_cents, ordered_at, shipped_at, delivered_at, updated_at, _loaded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY run DESC) AS last_rn
    FROM ({{chosen_orders}})
) WHERE last_rn = 1
