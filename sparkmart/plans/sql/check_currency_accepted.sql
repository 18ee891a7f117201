WITH stg_products AS ({{stg_products}})
SELECT product_id, currency_code FROM stg_products
WHERE currency_code IS NOT NULL
  AND currency_code NOT IN ('EUR', 'USD', 'GBP', 'CHF', 'SEK', 'DKK', 'NOK')
