WITH e AS ({{crm_extracts}}),
seq AS (
    SELECT *,
           lag(extract_id) OVER w AS prev_extract,
           lag(customer_name) OVER w AS p_name, lag(email) OVER w AS p_email, lag(city) OVER w AS p_city,
           lag(country_code) OVER w AS p_cc, lag(loyalty_tier) OVER w AS p_tier, lag(is_deleted) OVER w AS p_del
    FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY extract_id)
),
v AS (
    SELECT * FROM seq
    WHERE prev_extract IS NULL
       OR customer_name IS DISTINCT FROM p_name OR email IS DISTINCT FROM p_email
       OR city IS DISTINCT FROM p_city OR country_code IS DISTINCT FROM p_cc
       OR loyalty_tier IS DISTINCT FROM p_tier OR is_deleted IS DISTINCT FROM p_del
)
SELECT md5('' || length(customer_id::VARCHAR) || ':' || customer_id::VARCHAR || '|'
           || length(strftime(extracted_at, '%Y-%m-%d %H:%M:%S')) || ':' || strftime(extracted_at, '%Y-%m-%d %H:%M:%S')) AS scd_id,
       customer_id, customer_name, email, city, country_code, loyalty_tier, is_deleted, updated_at,
       extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS valid_to
FROM v
