WITH stg_orders AS ({{stg_orders}}),
p AS (SELECT DISTINCT ON (payment_id) *, lower(trim(payment_status, ' ')) AS st FROM raw_payments),
s AS (
    SELECT order_id, count(*) AS attempts,
           coalesce(sum(amount_cents) FILTER (WHERE st = 'succeeded'), 0) AS ok,
           coalesce(sum(amount_cents) FILTER (WHERE st = 'refunded'), 0) AS back
    FROM p GROUP BY order_id
),
j AS (
    SELECT o.order_id, o.customer_id, o.status_code,
           o.order_total_cents - coalesce(o.discount_cents, 0) AS amount_due_cents,
           coalesce(s.attempts, 0) AS attempts, coalesce(s.ok, 0) AS ok, coalesce(s.back, 0) AS back
    FROM stg_orders o LEFT JOIN s ON o.order_id = s.order_id
)
SELECT order_id, customer_id, status_code, amount_due_cents, attempts::BIGINT AS payment_attempts,
       ok::BIGINT AS succeeded_cents, back::BIGINT AS refunded_cents, (ok - back)::BIGINT AS net_paid_cents,
       CASE WHEN back > 0 AND ok - back <= 0 THEN 'refunded'
            WHEN ok - back > 0 AND ok - back >= amount_due_cents THEN 'paid'
            WHEN ok - back > 0 THEN 'partially_paid'
            ELSE 'unpaid' END AS payment_state
FROM j
