SELECT
    strftime(order_date_utc, '%Y-%m-%d') AS order_date,
    platform,
    count(*) AS order_count,
    count(DISTINCT order_id) AS unique_orders,
    sum(gross_sales)::DECIMAL(18, 2) AS gmv,
    sum(discount_amount)::DECIMAL(18, 2) AS total_discounts,
    sum(total)::DECIMAL(18, 2) AS total_revenue,
    round(avg(gross_sales) * (1 + 1e-14), 2)::DECIMAL(18, 2) AS avg_order_value,
    sum(quantity)::BIGINT AS units_sold,
    strftime(order_date_utc, '%Y-%m') AS order_month
FROM fact_orders
WHERE order_date_utc IS NOT NULL
GROUP BY ALL
