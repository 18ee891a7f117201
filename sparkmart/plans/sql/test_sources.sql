WITH t AS (
    SELECT 'customers_id_unique' AS test_name, (SELECT count(*) FROM (SELECT customer_id FROM raw_customers GROUP BY customer_id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'customers_id_not_null', (SELECT count(*) FROM raw_customers WHERE customer_id IS NULL)
    UNION ALL SELECT 'customers_email_unique', (SELECT count(*) FROM (SELECT email FROM raw_customers GROUP BY email HAVING count(*) > 1))
    UNION ALL SELECT 'customers_email_not_null', (SELECT count(*) FROM raw_customers WHERE email IS NULL)
    UNION ALL SELECT 'customers_country_exists', (SELECT count(*) FROM raw_customers c WHERE c.country_code IS NOT NULL
                                                  AND c.country_code NOT IN (SELECT country_code FROM country_codes WHERE country_code IS NOT NULL))
    UNION ALL SELECT 'products_id_unique', (SELECT count(*) FROM (SELECT product_id FROM raw_products GROUP BY product_id HAVING count(*) > 1))
    UNION ALL SELECT 'products_id_not_null', (SELECT count(*) FROM raw_products WHERE product_id IS NULL)
    UNION ALL SELECT 'orders_id_unique', (SELECT count(*) FROM (SELECT order_id FROM raw_orders GROUP BY order_id HAVING count(*) > 1))
    UNION ALL SELECT 'orders_id_not_null', (SELECT count(*) FROM raw_orders WHERE order_id IS NULL)
    UNION ALL SELECT 'orders_customer_exists', (SELECT count(*) FROM raw_orders o WHERE o.customer_id IS NOT NULL
                                                AND o.customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL))
    UNION ALL SELECT 'orders_product_exists', (SELECT count(*) FROM raw_orders o WHERE o.product_id IS NOT NULL
                                               AND o.product_id NOT IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL))
    UNION ALL SELECT 'orders_status_accepted', (SELECT count(*) FROM raw_orders o WHERE o.status_code IS NOT NULL
                                                AND o.status_code NOT IN (SELECT status_code FROM order_status_mapping WHERE status_code IS NOT NULL))
    UNION ALL SELECT 'orders_payment_exists', (SELECT count(*) FROM raw_orders o WHERE o.payment_method_code IS NOT NULL
                                               AND o.payment_method_code NOT IN (SELECT payment_method_code FROM payment_methods WHERE payment_method_code IS NOT NULL))
)
SELECT test_name, failures::BIGINT AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'warn' END AS status FROM t
