SELECT product_id,
       trim(product_name, ' ') AS product_name,
       trim(category, ' ') AS product_category,
       price_cents,
       round(price_cents::DECIMAL(38,0) / 100, 2)::DOUBLE AS price_amount,
       upper(trim(currency_code, ' ')) AS currency_code,
       coalesce(is_available, true) AS is_available
FROM raw_products
WHERE product_id IS NOT NULL
