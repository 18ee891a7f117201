WITH stg_orders AS ({{stg_orders}})
SELECT order_id, ordered_at, shipped_at FROM stg_orders WHERE shipped_at < ordered_at
