SELECT row_count FROM (SELECT count(*) AS row_count FROM raw_orders)
WHERE row_count < 1 OR row_count > 1000000000
