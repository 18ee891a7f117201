WITH stg_products AS ({{stg_products}})
SELECT product_id, length(product_name)::INTEGER AS name_length FROM stg_products
WHERE product_name IS NOT NULL AND (length(product_name) < 1 OR length(product_name) > 255)
