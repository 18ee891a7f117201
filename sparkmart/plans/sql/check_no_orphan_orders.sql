WITH stg_orders AS ({{stg_orders}}), stg_customers AS ({{stg_customers}})
SELECT o.order_id, o.customer_id
FROM stg_orders o
WHERE o.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.customer_id = o.customer_id)
