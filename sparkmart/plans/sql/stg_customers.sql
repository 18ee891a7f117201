SELECT customer_id,
       trim(first_name, ' ') AS first_name,
       trim(last_name, ' ') AS last_name,
       trim(first_name, ' ') || ' ' || trim(last_name, ' ') AS full_name,
       lower(trim(email, ' ')) AS email,
       upper(trim(country_code, ' ')) AS country_code,
       coalesce(is_active, false) AS is_active,
       created_at
FROM raw_customers
WHERE customer_id IS NOT NULL
