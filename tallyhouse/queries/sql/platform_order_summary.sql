SELECT
    platform,
    count(*) AS order_count,
    count(*) FILTER (product_id IS NULL) AS unmapped_lines,
    sum(gross_sales)::DECIMAL(18, 2) AS total_gmv,
    round(avg(gross_sales) * (1 + 1e-14), 2)::DECIMAL(18, 2) AS avg_order_value,
    min(order_date_utc) AS earliest_order,
    max(order_date_utc) AS latest_order
FROM fact_orders
GROUP BY platform
