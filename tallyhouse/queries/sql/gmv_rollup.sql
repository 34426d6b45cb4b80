WITH periods AS (
    SELECT 'day' AS grain, strftime(order_date_utc, '%Y-%m-%d') AS period, platform, gross_sales FROM fact_orders
    UNION ALL
    SELECT 'month', strftime(order_date_utc, '%Y-%m'), platform, gross_sales FROM fact_orders
    UNION ALL
    SELECT 'total', 'all', platform, gross_sales FROM fact_orders
)
SELECT grain, period, coalesce(platform, 'All') AS platform,
    count(*) AS line_count, sum(gross_sales)::DECIMAL(18, 2) AS gmv
FROM periods
WHERE period IS NOT NULL
GROUP BY grain, period, ROLLUP (periods.platform)
