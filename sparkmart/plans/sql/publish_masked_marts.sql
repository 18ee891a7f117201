SELECT * REPLACE (CASE WHEN contains(customer_email, '@') THEN '***' || regexp_extract(customer_email, '@[^@]*$')
                       WHEN customer_email IS NOT NULL THEN '***' END AS customer_email)
FROM ({{fct_orders}})
