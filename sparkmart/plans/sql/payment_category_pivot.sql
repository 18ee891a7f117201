WITH stg_orders AS ({{stg_orders}}),
o AS (
    SELECT s.customer_id, p.payment_category
    FROM stg_orders s LEFT JOIN payment_methods p ON s.payment_method_code = p.payment_method_code
    WHERE s.customer_id IS NOT NULL
)
SELECT customer_id,
       count(*) FILTER (WHERE payment_category = 'Card') AS card,
       count(*) FILTER (WHERE payment_category = 'Digital Wallet') AS digital_wallet,
       count(*) FILTER (WHERE payment_category = 'Bank') AS bank,
       count(*) FILTER (WHERE payment_category = 'Cash') AS cash,
       count(*) FILTER (WHERE payment_category = 'Voucher') AS voucher,
       count(*) FILTER (WHERE payment_category = 'Credit') AS credit,
       count(*) AS total_orders
FROM o GROUP BY customer_id
