WITH stg_customers AS ({{stg_customers}}),
stg_orders AS ({{stg_orders}}),
o AS (
    SELECT s.*, m.status_category
    FROM stg_orders s LEFT JOIN order_status_mapping m ON s.status_code = m.status_code
),
metrics AS (
    SELECT customer_id,
           count(*) AS total_orders,
           count(*) FILTER (WHERE status_category = 'Completed') AS completed_orders,
           count(*) FILTER (WHERE status_category = 'Cancelled') AS cancelled_orders,
           sum(order_total_cents) FILTER (WHERE status_category = 'Completed') AS value_cents,
           avg(order_total_cents::DECIMAL(38,0)) FILTER (WHERE status_category = 'Completed') AS avg_cents,
           min(ordered_at) AS first_order_at,
           max(ordered_at) AS last_order_at
    FROM o GROUP BY customer_id
),
j AS (
    SELECT c.*, cc.country_name, cc.region AS country_region, cc.currency_code AS country_currency,
           m.total_orders, m.completed_orders, m.cancelled_orders,
           coalesce(m.value_cents, 0)::DECIMAL(38,0) / 100 AS ltv,
           m.avg_cents / 100 AS aov, m.first_order_at, m.last_order_at
    FROM stg_customers c
    LEFT JOIN metrics m ON c.customer_id = m.customer_id
    LEFT JOIN country_codes cc ON c.country_code = cc.country_code
)
SELECT customer_id, first_name, last_name, full_name, email, country_code, country_name,
       country_region, country_currency, is_active, created_at AS customer_since,
       coalesce(total_orders, 0)::BIGINT AS total_orders,
       coalesce(completed_orders, 0)::BIGINT AS completed_orders,
       coalesce(cancelled_orders, 0)::BIGINT AS cancelled_orders,
       ltv::DOUBLE AS lifetime_value, aov::DOUBLE AS average_order_value,
       first_order_at, last_order_at,
       (last_order_at::DATE - first_order_at::DATE)::INTEGER AS customer_lifespan_days,
       CASE WHEN ltv >= 500 THEN 'VIP' WHEN ltv >= 200 THEN 'Regular'
            WHEN ltv >= 50 THEN 'Occasional' WHEN ltv > 0 THEN 'New' ELSE 'Prospect' END
           AS customer_segment,
       CASE WHEN last_order_at IS NULL THEN 'Never Ordered'
            WHEN last_order_at >= DATE '2025-01-06' - INTERVAL 30 DAY THEN 'Active'
            WHEN last_order_at >= DATE '2025-01-06' - INTERVAL 90 DAY THEN 'At Risk'
            WHEN last_order_at >= DATE '2025-01-06' - INTERVAL 180 DAY THEN 'Dormant'
            ELSE 'Churned' END AS engagement_status,
       ltv >= 500 AS is_high_value,
       coalesce(created_at::DATE = first_order_at::DATE, false) AS is_first_order_same_day
FROM j
