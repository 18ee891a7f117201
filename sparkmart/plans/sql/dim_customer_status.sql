WITH stg_customers AS ({{stg_customers}}), m AS ({{int_customer_order_metrics}})
SELECT c.customer_id, c.full_name, m.order_count, m.total_amount, m.last_order_at,
       (DATE '2025-01-06' - m.last_order_at::DATE)::INTEGER AS days_since_last_order,
       CASE WHEN m.total_amount >= 1000 THEN 'VIP' WHEN m.total_amount >= 500 THEN 'Regular'
            WHEN m.total_amount >= 100 THEN 'Occasional' ELSE 'New' END AS value_tier,
       CASE WHEN DATE '2025-01-06' - m.last_order_at::DATE <= 90 THEN 'Active'
            WHEN DATE '2025-01-06' - m.last_order_at::DATE <= 180 THEN 'At Risk' ELSE 'Churned' END AS activity_status
FROM stg_customers c LEFT JOIN m ON c.customer_id = m.customer_id
