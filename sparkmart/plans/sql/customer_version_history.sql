WITH h AS ({{crm_snapshot_timestamp}}),
k AS (SELECT customer_id FROM h GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1)
SELECT h.customer_id, row_number() OVER (ORDER BY h.valid_from)::INTEGER AS version_number,
       h.customer_name, h.email, h.city, h.loyalty_tier, h.valid_from, h.valid_to
FROM h JOIN k ON h.customer_id = k.customer_id
