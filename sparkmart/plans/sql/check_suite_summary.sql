WITH stg_orders AS ({{stg_orders}}), stg_customers AS ({{stg_customers}}),
n AS (
    SELECT 'check_no_orphan_orders' AS check_name, 'error' AS severity,
           (SELECT count(*) FROM ({{check_no_orphan_orders}})) AS failures, 0 AS warn_at, 1000 AS error_at
    UNION ALL SELECT 'check_ship_before_order', 'warn', (SELECT count(*) FROM ({{check_ship_before_order}})), 0, NULL
    UNION ALL SELECT 'check_discount_limit', 'warn', (SELECT count(*) FROM ({{check_discount_limit}})), 10, NULL
    UNION ALL SELECT 'check_valid_email', 'error', (SELECT count(*) FROM ({{check_valid_email}})), 0, 100
    UNION ALL SELECT 'check_line_quantity_range', 'error', (SELECT count(*) FROM ({{check_line_quantity_range}})), 0, 0
    UNION ALL SELECT 'check_events_not_in_future', 'warn', (SELECT count(*) FROM ({{check_events_not_in_future}})), 0, NULL
)
SELECT check_name, severity, failures::BIGINT AS failures,
       CASE WHEN severity = 'error' AND error_at IS NOT NULL AND failures > error_at THEN 'error'
            WHEN failures > warn_at THEN 'warn' ELSE 'pass' END AS status
FROM n
