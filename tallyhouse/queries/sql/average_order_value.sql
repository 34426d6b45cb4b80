WITH lines AS (SELECT *, strftime(order_date_utc, '%Y-%m') AS order_month FROM fact_orders)
SELECT
    order_month,
    coalesce(platform, 'All') AS platform,
    count(DISTINCT (lines.platform, order_id)) AS unique_orders,
    sum(total)::DECIMAL(18, 2) AS total_revenue,
    round(total_revenue / unique_orders * (1 + 1e-14), 2)::DECIMAL(18, 2) AS aov
FROM lines
WHERE order_month IS NOT NULL
GROUP BY order_month, ROLLUP (lines.platform)
