WITH dc AS ({{dim_customers}}), dp AS ({{dim_products}}), fo AS ({{fct_orders}}),
t AS (
    SELECT 'dim_customers_id_unique' AS test_name, 'dim_customers' AS model_name,
           (SELECT count(*) FROM (SELECT customer_id FROM dc GROUP BY customer_id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'dim_customers_id_not_null', 'dim_customers', (SELECT count(*) FROM dc WHERE customer_id IS NULL)
    UNION ALL SELECT 'dim_customers_segment_accepted', 'dim_customers',
           (SELECT count(*) FROM dc WHERE customer_segment IS NOT NULL
            AND customer_segment NOT IN ('VIP', 'Regular', 'Occasional', 'New', 'Prospect'))
    UNION ALL SELECT 'dim_products_id_unique', 'dim_products',
           (SELECT count(*) FROM (SELECT product_id FROM dp GROUP BY product_id HAVING count(*) > 1))
    UNION ALL SELECT 'fct_orders_id_unique', 'fct_orders',
           (SELECT count(*) FROM (SELECT order_id FROM fo GROUP BY order_id HAVING count(*) > 1))
    UNION ALL SELECT 'fct_orders_id_not_null', 'fct_orders', (SELECT count(*) FROM fo WHERE order_id IS NULL)
    UNION ALL SELECT 'fct_orders_customer_exists', 'fct_orders',
           (SELECT count(*) FROM fo WHERE customer_id IS NOT NULL
            AND customer_id NOT IN (SELECT customer_id FROM dc WHERE customer_id IS NOT NULL))
    UNION ALL SELECT 'no_orphan_orders', 'fct_orders',
           (SELECT count(*) FROM fo WHERE customer_id IS NULL
            OR customer_id NOT IN (SELECT customer_id FROM dc WHERE customer_id IS NOT NULL))
    UNION ALL SELECT 'revenue_not_negative', 'fct_orders', (SELECT count(*) FROM fo WHERE net_revenue < 0)
)
SELECT test_name, model_name, failures::BIGINT AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'warn' END AS status
FROM t
