WITH stg_orders AS ({{stg_orders}})
SELECT date_trunc('month', o.order_date)::DATE AS month,
       (sum(o.order_total_cents)::DECIMAL(38,0) / 100)::DOUBLE AS revenue,
       count(*) AS completed_orders,
       count(DISTINCT o.customer_id) AS customers
FROM stg_orders o JOIN order_status_mapping m ON o.status_code = m.status_code
WHERE m.status_category = 'Completed'
GROUP BY 1
