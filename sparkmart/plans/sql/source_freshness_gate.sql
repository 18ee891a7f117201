WITH clock AS (SELECT TIMESTAMP '2025-01-01' AS now),
timed AS (
    SELECT 'raw_orders' AS source_name, _loaded_at AS t, INTERVAL 12 HOUR AS warn, INTERVAL 24 HOUR AS error FROM raw_orders
    UNION ALL SELECT 'raw_events', event_timestamp, INTERVAL 1 HOUR, INTERVAL 6 HOUR FROM raw_events WHERE event_timestamp >= TIMESTAMP '2024-12-25'
    UNION ALL SELECT 'raw_payments', paid_at, INTERVAL 2 HOUR, INTERVAL 6 HOUR FROM raw_payments WHERE lower(trim(payment_status, ' ')) = 'succeeded'
    UNION ALL SELECT 'crm_customer_extracts', extracted_at, INTERVAL 168 HOUR, INTERVAL 336 HOUR FROM crm_customer_extracts WHERE NOT is_deleted
    UNION ALL SELECT 'journal_entries', posted_at, INTERVAL 24 HOUR, INTERVAL 48 HOUR FROM journal_entries WHERE is_posted
)
SELECT source_name, count(*) AS rows_checked, max(t) AS max_loaded_at, floor(epoch_us(any_value(now) - max(t)) / 1000000)::BIGINT AS age_in_seconds,
       CASE WHEN max(t) + any_value(error) < any_value(now) THEN 'error' WHEN max(t) + any_value(warn) < any_value(now) THEN 'warn' ELSE 'pass' END AS status
FROM timed, clock WHERE t <= now GROUP BY source_name
