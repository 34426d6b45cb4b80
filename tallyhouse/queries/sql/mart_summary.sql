SELECT
    'daily_sales_summary' AS table_name, count(*) AS row_count, coalesce(sum(order_count), 0)::BIGINT AS line_count,
    coalesce(sum(gmv), 0)::DECIMAL(18, 2) AS control_total,
    min(order_month) AS first_month, max(order_month) AS last_month
FROM daily_sales_summary
UNION ALL
SELECT
    'product_performance', count(*), coalesce(sum(order_count), 0)::BIGINT,
    coalesce(sum(gmv), 0)::DECIMAL(18, 2), min(order_month), max(order_month)
FROM product_performance
UNION ALL
SELECT
    'channel_analysis', count(*), coalesce(sum(order_count), 0)::BIGINT,
    coalesce(sum(gross_revenue), 0)::DECIMAL(18, 2), min(order_month), max(order_month)
FROM channel_analysis
UNION ALL
SELECT
    'customer_cohort', count(*), coalesce(sum(order_count), 0)::BIGINT,
    coalesce(sum(cohort_revenue), 0)::DECIMAL(18, 2), min(cohort_month), max(cohort_month)
FROM customer_cohort
