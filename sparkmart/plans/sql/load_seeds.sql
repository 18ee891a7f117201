SELECT 'country_codes' AS seed_name, count(*) AS row_count FROM country_codes
UNION ALL SELECT 'order_status_mapping', count(*) FROM order_status_mapping
UNION ALL SELECT 'payment_methods', count(*) FROM payment_methods
