WITH orders AS ({{stg_orders}}),
paid AS (SELECT order_id, lower(trim(payment_status, ' ')) AS state FROM raw_payments),
counts AS (
    SELECT 'line_quantity_positive' AS check_name, 'error' AS severity, count(*) AS failures FROM raw_order_lines WHERE quantity <= 0
    UNION ALL SELECT 'product_price_positive', 'error', count(*) FROM raw_products WHERE price_cents < 0
    UNION ALL SELECT 'completed_without_payment', 'warn', count(*) FROM orders JOIN order_status_mapping USING (status_code)
              WHERE status_category = 'Completed' AND order_id NOT IN (SELECT order_id FROM paid WHERE state = 'succeeded' AND order_id IS NOT NULL)
    UNION ALL SELECT 'refunded_without_refund', 'warn', count(*) FROM orders
              WHERE status_code = 'RFD' AND order_id NOT IN (SELECT order_id FROM paid WHERE state = 'refunded' AND order_id IS NOT NULL)
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM counts
