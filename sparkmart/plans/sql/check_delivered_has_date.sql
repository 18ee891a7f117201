WITH stg_orders AS ({{stg_orders}})
SELECT order_id, status_code FROM stg_orders WHERE status_code = 'DLV' AND delivered_at IS NULL
