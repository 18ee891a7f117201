WITH stg_orders AS ({{stg_orders}}) SELECT order_id, order_date, order_total FROM stg_orders
