SELECT 'orders_status_not_constant' AS test_name, count(DISTINCT status_code) AS observed,
       count(DISTINCT status_code) = 1 AS failed FROM raw_orders
UNION ALL
SELECT 'customers_email_at_least_one', count(email), count(email) = 0 FROM raw_customers
UNION ALL
SELECT 'status_distinct_count', count(DISTINCT upper(trim(status_code, ' '))),
       count(DISTINCT upper(trim(status_code, ' '))) <> 9 FROM raw_orders
