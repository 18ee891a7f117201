WITH a AS (SELECT order_id, line_number, line_total_cents, count(*) AS n FROM raw_order_lines GROUP BY ALL),
b AS (SELECT order_id, line_number, line_total_cents, count(*) AS n FROM (SELECT DISTINCT * FROM raw_order_lines) GROUP BY ALL),
j AS (
    SELECT coalesce(a.order_id, b.order_id) AS order_id, coalesce(a.line_number, b.line_number) AS line_number,
           coalesce(a.line_total_cents, b.line_total_cents) AS line_total_cents,
           coalesce(a.n, 0) AS na, coalesce(b.n, 0) AS nb
    FROM a FULL JOIN b ON a.order_id IS NOT DISTINCT FROM b.order_id AND a.line_number IS NOT DISTINCT FROM b.line_number
        AND a.line_total_cents IS NOT DISTINCT FROM b.line_total_cents
)
SELECT 'a' AS side, order_id, line_number, line_total_cents, (na - nb)::BIGINT AS n FROM j WHERE na > nb
UNION ALL
SELECT 'b', order_id, line_number, line_total_cents, (nb - na)::BIGINT FROM j WHERE nb > na
