WITH stg_customers AS ({{stg_customers}})
SELECT customer_id, md5(email) AS email_hash,
       CASE WHEN first_name = '' THEN '' ELSE substr(first_name, 1, 1) || '***' END AS first_name_masked,
       CASE WHEN last_name = '' THEN '' ELSE substr(last_name, 1, 1) || '***' END AS last_name_masked,
       country_code, is_active
FROM stg_customers
