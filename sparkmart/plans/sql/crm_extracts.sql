SELECT extract_id, extracted_at, customer_id, customer_name, email, city, country_code, loyalty_tier,
       is_deleted, updated_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id, extract_id
        ORDER BY updated_at DESC, extracted_at DESC NULLS LAST, customer_name DESC NULLS LAST,
                 email DESC NULLS LAST, city DESC NULLS LAST, country_code DESC NULLS LAST,
                 loyalty_tier DESC NULLS LAST, is_deleted DESC NULLS LAST) AS rn
    FROM crm_customer_extracts
) WHERE rn = 1
