WITH e AS ({{crm_extracts}}),
seq AS (
    SELECT customer_id, extract_id, extracted_at, city,
           lag(city) OVER (PARTITION BY customer_id ORDER BY extract_id) AS prev_city,
           lag(extract_id) OVER (PARTITION BY customer_id ORDER BY extract_id) AS prev_extract
    FROM e
),
changes AS (
    SELECT * FROM seq WHERE prev_extract IS NOT NULL AND city IS DISTINCT FROM prev_city
),
last_change AS (
    SELECT customer_id, arg_max({'p': prev_city, 'at': extracted_at}, extract_id) AS c
    FROM changes GROUP BY customer_id
),
current AS (SELECT customer_id, arg_max({'c': city}, extract_id).c AS current_city FROM e GROUP BY customer_id)
SELECT c.customer_id, c.current_city, l.c.p AS previous_city, l.c.at AS city_changed_at
FROM current c LEFT JOIN last_change l ON c.customer_id = l.customer_id
