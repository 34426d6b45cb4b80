SELECT
    customer_email,
    strftime(min(order_date_utc), '%Y-%m') AS cohort_month,
    min(order_date_utc) AS first_order_at,
    max(order_date_utc) AS last_order_at,
    count(DISTINCT order_id) AS unique_orders,
    count(*) AS line_count,
    coalesce(sum(gross_sales), 0)::DECIMAL(18, 2) AS gmv,
    unique_orders > 1 AS is_repeat
FROM identified_orders
GROUP BY customer_email
