WITH f AS ({{fct_orders}}),
c AS (SELECT * FROM f WHERE is_completed AND customer_id IS NOT NULL),
t AS (SELECT customer_id, sum(order_total_cents) AS total_cents FROM c GROUP BY customer_id)
SELECT c.order_id, c.customer_id, c.order_total,
       (t.total_cents::DECIMAL(38,0) / 100)::DOUBLE AS customer_total,
       CASE WHEN c.order_total IS NOT NULL AND t.total_cents IS NOT NULL AND t.total_cents <> 0
            THEN c.order_total_cents::DOUBLE / t.total_cents::DOUBLE END AS share
FROM c JOIN t ON c.customer_id = t.customer_id
