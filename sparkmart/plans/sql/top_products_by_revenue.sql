WITH d AS ({{dim_products}})
SELECT row_number() OVER (ORDER BY total_revenue DESC, product_id)::INTEGER AS revenue_rank,
       product_id, product_name, total_revenue
FROM d ORDER BY total_revenue DESC, product_id LIMIT 10
