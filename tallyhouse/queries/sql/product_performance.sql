SELECT
    product_id, platform,
    strftime(order_date_utc, '%Y-%m') AS order_month,
    count(*) AS order_count,
    sum(quantity)::BIGINT AS units_sold,
    sum(gross_sales)::DECIMAL(18, 2) AS gmv,
    round(avg(gross_sales) * (1 + 1e-14), 2)::DECIMAL(18, 2) AS avg_selling_price,
    product_master.product_name, category, base_price_usd,
    count(order_date_utc) FILTER (order_status IN ('refunded', 'Cancelled')) AS refund_count,
    round(100 * refund_count / order_count * (1 + 1e-14), 2) AS refund_rate
FROM fact_orders
JOIN product_master USING (product_id)
GROUP BY product_id, platform, order_month, product_master.product_name, category, base_price_usd
