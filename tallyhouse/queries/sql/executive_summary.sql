SELECT
    sum(gross_sales)::DECIMAL(18, 2) AS total_gmv,
    count(DISTINCT (platform, order_id)) AS total_orders,
    round(sum(total) / total_orders * (1 + 1e-14), 2)::DECIMAL(18, 2) AS aov,
    (SELECT sum(net_revenue) FROM fact_financials)::DECIMAL(18, 2) AS net_revenue
FROM fact_orders
