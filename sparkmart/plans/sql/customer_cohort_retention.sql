WITH stg_orders AS ({{stg_orders}}),
active AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
    FROM stg_orders WHERE customer_id IS NOT NULL
),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
counts AS (
    SELECT c.cohort_month,
           ((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month))::INTEGER AS months_since,
           count(*) AS active_customers
    FROM active a JOIN cohorts c ON a.customer_id = c.customer_id
    GROUP BY 1, 2
)
SELECT k.cohort_month, k.months_since, s.cohort_size, k.active_customers,
       k.active_customers::DOUBLE / s.cohort_size AS retention
FROM counts k JOIN sizes s ON k.cohort_month = s.cohort_month
