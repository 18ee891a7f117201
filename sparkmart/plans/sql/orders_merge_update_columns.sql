WITH c AS ({{chosen_orders}}),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY run) AS k FROM c) WHERE k = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY run DESC) AS k FROM c) WHERE k = 1)
SELECT f.order_id, f.customer_id, f.product_id, f.quantity, l.status_code, f.payment_method_code,
       f.order_total_cents, f.discount_cents, f.ordered_at, f.shipped_at, f.delivered_at, l.updated_at, f._loaded_at
FROM f JOIN l ON f.order_id = l.order_id
