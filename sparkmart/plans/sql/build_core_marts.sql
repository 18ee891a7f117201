WITH tm AS ({{test_marts}}),
counts AS (
    SELECT 'stg_customers' AS model_name, (SELECT count(*) FROM ({{stg_customers}})) AS row_count
    UNION ALL SELECT 'stg_products', (SELECT count(*) FROM ({{stg_products}}))
    UNION ALL SELECT 'stg_orders', (SELECT count(*) FROM ({{stg_orders}}))
    UNION ALL SELECT 'dim_customers', (SELECT count(*) FROM ({{dim_customers}}))
    UNION ALL SELECT 'dim_products', (SELECT count(*) FROM ({{dim_products}}))
    UNION ALL SELECT 'fct_orders', (SELECT count(*) FROM ({{fct_orders}}))
)
SELECT c.model_name, c.row_count::BIGINT AS row_count,
       (SELECT count(*) FROM tm WHERE tm.model_name = c.model_name AND tm.failures > 0)::BIGINT AS tests_failed
FROM counts c
