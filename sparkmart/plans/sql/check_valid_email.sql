WITH stg_customers AS ({{stg_customers}})
SELECT customer_id, email FROM stg_customers WHERE email IS NOT NULL AND email NOT LIKE '%@%.%'
