WITH stg_orders AS ({{stg_orders}}), h AS ({{crm_snapshot_timestamp}})
SELECT o.order_id, o.customer_id, o.ordered_at, o.order_total, h.customer_name, h.city, h.loyalty_tier,
       h.valid_from AS version_valid_from
FROM stg_orders o
LEFT JOIN h ON o.customer_id = h.customer_id AND h.valid_from <= o.ordered_at
           AND (h.valid_to IS NULL OR o.ordered_at < h.valid_to)
