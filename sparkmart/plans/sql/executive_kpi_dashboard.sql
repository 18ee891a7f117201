WITH o AS (SELECT *, date_trunc('month', order_date)::DATE AS month FROM ({{fct_orders}})),
r AS (
    SELECT *, coalesce(customer_region, 'Unknown') AS region FROM o
    UNION ALL SELECT *, 'All' FROM o
),
g AS (
    SELECT month, region, count(*) AS orders, count(*) FILTER (is_completed) AS completed_orders,
           count(*) FILTER (is_cancelled) AS cancelled_orders, count(*) FILTER (is_first_order) AS first_orders,
           count(DISTINCT customer_id) AS customers, coalesce(sum(net_revenue), 0)::DOUBLE AS revenue
    FROM r GROUP BY month, region
)
SELECT *, CASE WHEN completed_orders = 0 THEN 0 ELSE revenue / completed_orders END AS average_order_value,
       cancelled_orders / orders AS cancellation_rate
FROM g
