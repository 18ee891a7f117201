WITH stg_products AS ({{stg_products}}),
stg_orders AS ({{stg_orders}}),
o AS (
    SELECT s.*, m.status_category
    FROM stg_orders s LEFT JOIN order_status_mapping m ON s.status_code = m.status_code
),
metrics AS (
    SELECT product_id,
           count(*) AS total_orders,
           sum(quantity) AS qty,
           sum(order_total_cents) FILTER (WHERE status_category = 'Completed') AS rev_cents,
           avg(order_total_cents::DECIMAL(38,0)) FILTER (WHERE status_category = 'Completed') AS avg_cents,
           count(DISTINCT customer_id) AS unique_customers,
           min(ordered_at) AS first_sold_at, max(ordered_at) AS last_sold_at
    FROM o GROUP BY product_id
),
j AS (
    SELECT p.*, coalesce(m.total_orders, 0) AS n, m.qty,
           coalesce(m.rev_cents, 0)::DECIMAL(38,0) / 100 AS revenue, m.avg_cents / 100 AS aov,
           m.unique_customers, m.first_sold_at, m.last_sold_at
    FROM stg_products p LEFT JOIN metrics m ON p.product_id = m.product_id
)
SELECT product_id, product_name, product_category, price_cents, price_amount, currency_code,
       is_available, n::BIGINT AS total_orders, coalesce(qty, 0)::BIGINT AS total_quantity_sold,
       revenue::DOUBLE AS total_revenue, aov::DOUBLE AS avg_order_value,
       coalesce(unique_customers, 0)::BIGINT AS unique_customers, first_sold_at, last_sold_at,
       CASE WHEN revenue >= 100 THEN 'Best Seller' WHEN revenue >= 50 THEN 'Popular'
            WHEN revenue > 0 THEN 'Regular' ELSE 'New/No Sales' END AS product_performance_tier,
       CASE WHEN price_cents >= 10000 THEN 'Premium' WHEN price_cents >= 5000 THEN 'Mid-Range'
            ELSE 'Budget' END AS price_tier,
       n >= 5 AS is_popular
FROM j
