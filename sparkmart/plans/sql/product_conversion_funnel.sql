WITH e AS (SELECT DISTINCT ON (event_id) * FROM raw_events),
p AS (
    SELECT lower(trim(event_type, ' ')) AS event_type,
           CASE WHEN json_valid(properties) THEN TRY_CAST(json_extract(properties, '$.product.id') AS BIGINT) END AS product_id
    FROM e
)
SELECT product_id,
       count(*) FILTER (WHERE event_type = 'product_view') AS views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
       CASE WHEN count(*) FILTER (WHERE event_type = 'product_view') > 0 THEN
           count(*) FILTER (WHERE event_type = 'add_to_cart')::DOUBLE / count(*) FILTER (WHERE event_type = 'product_view')
       END AS conversion
FROM p WHERE product_id IS NOT NULL AND event_type IN ('product_view', 'add_to_cart')
GROUP BY product_id
