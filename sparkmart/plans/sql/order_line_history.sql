WITH daily AS (
    SELECT *, _loaded_at::DATE AS run,
           row_number() OVER (PARTITION BY order_id, line_number, _loaded_at::DATE
                              ORDER BY updated_at DESC, product_id DESC, quantity DESC, unit_price_cents DESC, is_removed DESC) AS rn
    FROM raw_order_line_changes
),
newer AS (
    SELECT *, max(updated_at) OVER (PARTITION BY order_id, line_number ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM daily WHERE rn = 1
)
SELECT order_id, line_number, product_id, quantity, unit_price_cents, is_removed, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY order_id, line_number ORDER BY run) AS valid_to
FROM newer WHERE before IS NULL OR updated_at > before
