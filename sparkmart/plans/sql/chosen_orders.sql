SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, run
        ORDER BY updated_at DESC, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
                 quantity DESC NULLS LAST, status_code DESC NULLS LAST,
                 payment_method_code DESC NULLS LAST, order_total_cents DESC NULLS LAST,
                 discount_cents DESC NULLS LAST, ordered_at DESC NULLS LAST,
                 shipped_at DESC NULLS LAST, delivered_at DESC NULLS LAST,
                 _loaded_at DESC NULLS LAST) AS rn
    FROM ({{accepted_orders}})
) WHERE rn = 1
