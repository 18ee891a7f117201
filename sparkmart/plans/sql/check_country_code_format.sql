SELECT customer_id, country_code FROM raw_customers
WHERE country_code IS NOT NULL AND NOT regexp_full_match(country_code, '[A-Z]{2}')
