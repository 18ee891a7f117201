WITH orders AS ({{stg_orders}}),
lines AS (SELECT DISTINCT ON (order_id, line_number) * FROM raw_order_lines),
placed AS (SELECT l.*, o.ordered_at FROM lines l JOIN orders o USING (order_id)),
in_force AS (
    SELECT order_id, line_number,
           arg_max({'price': price_cents, 'cost': cost_cents}, {'t': epoch_us(price_updated_at), 'x': -epoch_us(extracted_at)}) AS p
    FROM placed JOIN catalog_price_extracts c ON c.product_id = placed.product_id AND price_updated_at <= ordered_at
    GROUP BY order_id, line_number
)
SELECT order_id, line_number, product_id, ordered_at, quantity, unit_price_cents / 100 AS unit_price, p.price / 100 AS list_price,
       p.cost / 100 AS unit_cost, line_total_cents / 100 AS revenue, (line_total_cents - quantity * p.cost) / 100 AS margin
FROM placed LEFT JOIN in_force USING (order_id, line_number)
