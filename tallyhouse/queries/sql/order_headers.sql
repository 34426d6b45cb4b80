SELECT
    platform, order_id,
    min(order_date_utc) AS order_date_utc,
    coalesce(min(customer_email) FILTER (customer_email <> 'unknown'), 'unknown') AS customer_email,
    count(*) AS line_count,
    count(DISTINCT product_id) AS product_count,
    sum(quantity)::BIGINT AS units,
    sum(gross_sales)::DECIMAL(18, 2) AS gross_sales,
    sum(discount_amount)::DECIMAL(18, 2) AS discount_amount,
    sum(shipping)::DECIMAL(18, 2) AS shipping,
    sum(tax)::DECIMAL(18, 2) AS tax,
    sum(total)::DECIMAL(18, 2) AS total,
    count(*) FILTER (order_status IN ('refunded', 'Cancelled')) > 0 AS refunded
FROM fact_orders
GROUP BY platform, order_id
