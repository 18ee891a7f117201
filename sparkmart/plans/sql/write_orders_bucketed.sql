WITH stg_orders AS ({{stg_orders}}) SELECT order_id, customer_id FROM stg_orders
