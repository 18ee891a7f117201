WITH stg_orders AS ({{stg_orders}}),
spine AS (SELECT d::DATE AS order_date FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
daily AS (
    SELECT o.order_date, sum(o.order_total_cents) AS cents, count(*) AS n
    FROM stg_orders o JOIN order_status_mapping m ON o.status_code = m.status_code
    WHERE m.status_category = 'Completed'
    GROUP BY 1
)
SELECT s.order_date, coalesce((d.cents::DECIMAL(38,0) / 100)::DOUBLE, 0.0) AS revenue,
       coalesce(d.n, 0)::BIGINT AS completed_orders
FROM spine s LEFT JOIN daily d ON s.order_date = d.order_date
