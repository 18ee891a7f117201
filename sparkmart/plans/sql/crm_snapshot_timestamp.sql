WITH e AS ({{crm_extracts}}),
seq AS (
    SELECT *, max(updated_at) OVER (PARTITION BY customer_id ORDER BY extract_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max,
           lag(extract_id) OVER (PARTITION BY customer_id ORDER BY extract_id) AS prev_extract
    FROM e
),
v AS (SELECT * FROM seq WHERE prev_extract IS NULL OR updated_at > prior_max)
SELECT customer_id, customer_name, email, city, country_code, loyalty_tier, is_deleted, updated_at,
       updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to
FROM v
