WITH f AS ({{fct_orders}}) SELECT order_id, net_revenue FROM f
