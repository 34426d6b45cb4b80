SELECT * FROM fact_orders WHERE order_status IN ('refunded', 'Cancelled')
