WITH customers AS ({{dim_customers}}),
crm AS ({{customer_current_version}}),
orders AS ({{stg_orders}}),
last AS (
    SELECT customer_id, arg_max({'id': order_id, 'at': ordered_at, 'total': order_total, 'status': status_name}, {'t': ordered_at, 'o': order_id}) AS o
    FROM orders LEFT JOIN order_status_mapping USING (status_code) GROUP BY customer_id
),
visits AS (
    SELECT user_id AS customer_id, count(DISTINCT session_id) AS sessions, max(event_timestamp) AS last_seen_at
    FROM raw_events WHERE event_timestamp <= _loaded_at GROUP BY user_id
)
SELECT c.customer_id, full_name, c.email, city, loyalty_tier, customer_segment, engagement_status, total_orders, lifetime_value,
       o.id AS last_order_id, o.at AS last_order_at, o.total AS last_order_total, o.status AS last_order_status,
       coalesce(sessions, 0) AS sessions, last_seen_at
FROM customers c LEFT JOIN crm ON crm.customer_id = c.customer_id LEFT JOIN last ON last.customer_id = c.customer_id
LEFT JOIN visits ON visits.customer_id = c.customer_id
