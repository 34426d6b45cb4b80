WITH broken AS (
    SELECT platform, order_id, 'out_of_period' AS rule FROM fact_orders WHERE year(order_date_utc) NOT IN (2024, 2025)
    UNION
    SELECT platform, order_id, 'bad_quantity' FROM fact_orders WHERE coalesce(quantity, 0) < 1
    UNION
    SELECT platform, order_id, 'total_mismatch' FROM fact_orders
    WHERE platform = 'Shopify' AND total <> gross_sales - discount_amount + shipping + tax
    UNION
    SELECT 'TikTok', order_id, 'unconverted_currency' FROM tiktok_orders
    WHERE coalesce(currency, '') NOT IN ('USD', 'CAD')
), held AS (
    SELECT platform, order_id, string_agg(rule, '+' ORDER BY rule) AS broken_rules FROM broken GROUP BY ALL
), facts AS (
    SELECT 'fact_orders' AS table_name, platform, order_id, gross_sales AS amount FROM fact_orders
    UNION ALL
    SELECT 'fact_financials', platform, order_id, net_revenue FROM fact_financials
)
SELECT
    table_name, platform, coalesce(broken_rules, 'none') AS reasons, count(*) AS row_count,
    count(DISTINCT order_id) AS unique_orders, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS control_total
FROM facts LEFT JOIN held USING (platform, order_id)
GROUP BY ALL
