SELECT * FROM fact_orders WHERE platform = 'Shopify' AND order_date_utc IS NOT NULL AND customer_email <> 'unknown'
