WITH stg_customers AS ({{stg_customers}})
SELECT email, country_code, count(*) AS customers
FROM stg_customers WHERE email IS NOT NULL
GROUP BY email, country_code HAVING count(*) > 1
