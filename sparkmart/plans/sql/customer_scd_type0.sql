WITH e AS ({{crm_extracts}}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extract_id) AS rn FROM e)
SELECT customer_id, customer_name, email, city, country_code, loyalty_tier, is_deleted, updated_at,
       extract_id AS first_extract_id
FROM ranked WHERE rn = 1
