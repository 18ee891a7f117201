WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
                 quantity DESC NULLS LAST, status_code DESC NULLS LAST,
                 payment_method_code DESC NULLS LAST, order_total_cents DESC NULLS LAST,
                 discount_cents DESC NULLS LAST, ordered_at DESC NULLS LAST,
                 shipped_at DESC NULLS LAST, delivered_at DESC NULLS LAST,
                 _loaded_at DESC NULLS LAST) AS rn
    FROM raw_orders
    WHERE order_id IS NOT NULL AND ordered_at IS NOT NULL
)
SELECT order_id, customer_id, product_id, quantity,
       upper(trim(status_code, ' ')) AS status_code,
       upper(trim(payment_method_code, ' ')) AS payment_method_code,
       order_total_cents,
       round(order_total_cents::DECIMAL(38,0) / 100, 2)::DOUBLE AS order_total,
       discount_cents, ordered_at, ordered_at::DATE AS order_date, shipped_at, delivered_at,
       updated_at, shipped_at IS NOT NULL AS is_shipped, delivered_at IS NOT NULL AS is_delivered
FROM ranked WHERE rn = 1
