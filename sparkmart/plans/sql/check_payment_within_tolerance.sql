WITH stg_orders AS ({{stg_orders}}),
payments AS (SELECT DISTINCT * FROM raw_payments),
due AS (
    SELECT p.payment_id, p.order_id, p.amount_cents,
           o.order_total_cents - coalesce(o.discount_cents, 0) AS amount_due_cents
    FROM payments p JOIN stg_orders o ON p.order_id = o.order_id
    WHERE lower(trim(p.payment_status, ' ')) = 'succeeded'
)
SELECT payment_id, order_id, amount_cents, amount_due_cents FROM due
WHERE amount_due_cents > 0
  AND abs(amount_cents - amount_due_cents)::DOUBLE / amount_due_cents::DOUBLE * 100 > 1
