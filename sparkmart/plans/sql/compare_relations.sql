WITH early_orders AS (SELECT * FROM raw_orders WHERE _loaded_at < TIMESTAMP '2025-01-01 00:00:00'),
a AS ({{fct_orders}}),
b AS ({{fct_orders|raw_orders=early_orders}})
SELECT coalesce(a.order_id, b.order_id) AS order_id,
       a.order_id IS NOT NULL AS in_a,
       b.order_id IS NOT NULL AS in_b,
       CASE WHEN b.order_id IS NULL THEN 'only_a'
            WHEN a.order_id IS NULL THEN 'only_b'
            WHEN a.customer_id IS NOT DISTINCT FROM b.customer_id
        AND a.product_id IS NOT DISTINCT FROM b.product_id
        AND a.customer_name IS NOT DISTINCT FROM b.customer_name
        AND a.customer_email IS NOT DISTINCT FROM b.customer_email
        AND a.customer_country_code IS NOT DISTINCT FROM b.customer_country_code
        AND a.customer_country_name IS NOT DISTINCT FROM b.customer_country_name
        AND a.customer_region IS NOT DISTINCT FROM b.customer_region
        AND a.product_name IS NOT DISTINCT FROM b.product_name
        AND a.product_category IS NOT DISTINCT FROM b.product_category
        AND a.product_unit_price IS NOT DISTINCT FROM b.product_unit_price
        AND a.quantity IS NOT DISTINCT FROM b.quantity
        AND a.order_total_cents IS NOT DISTINCT FROM b.order_total_cents
        AND a.order_total IS NOT DISTINCT FROM b.order_total
        AND a.status_code IS NOT DISTINCT FROM b.status_code
        AND a.status_name IS NOT DISTINCT FROM b.status_name
        AND a.status_category IS NOT DISTINCT FROM b.status_category
        AND a.is_status_final IS NOT DISTINCT FROM b.is_status_final
        AND a.payment_method_code IS NOT DISTINCT FROM b.payment_method_code
        AND a.payment_method_name IS NOT DISTINCT FROM b.payment_method_name
        AND a.payment_method_category IS NOT DISTINCT FROM b.payment_method_category
        AND a.ordered_at IS NOT DISTINCT FROM b.ordered_at
        AND a.order_date IS NOT DISTINCT FROM b.order_date
        AND a.shipped_at IS NOT DISTINCT FROM b.shipped_at
        AND a.delivered_at IS NOT DISTINCT FROM b.delivered_at
        AND a.hours_to_ship IS NOT DISTINCT FROM b.hours_to_ship
        AND a.hours_to_deliver IS NOT DISTINCT FROM b.hours_to_deliver
        AND a.total_fulfillment_hours IS NOT DISTINCT FROM b.total_fulfillment_hours
        AND a.is_shipped IS NOT DISTINCT FROM b.is_shipped
        AND a.is_delivered IS NOT DISTINCT FROM b.is_delivered
        AND a.is_first_order IS NOT DISTINCT FROM b.is_first_order
        AND a.is_completed IS NOT DISTINCT FROM b.is_completed
        AND a.is_cancelled IS NOT DISTINCT FROM b.is_cancelled
        AND a.customer_order_number IS NOT DISTINCT FROM b.customer_order_number
        AND a.net_revenue IS NOT DISTINCT FROM b.net_revenue
            THEN 'same' ELSE 'changed' END AS outcome
FROM a FULL JOIN b ON a.order_id = b.order_id
