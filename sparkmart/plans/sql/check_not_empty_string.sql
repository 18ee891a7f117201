SELECT product_id, product_name FROM raw_products WHERE trim(product_name, ' ') = ''
