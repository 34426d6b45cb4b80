WITH amounts (platform, step, amount) AS (
    SELECT 'Shopify', 'raw', sum(subtotal) FROM shopify_orders
    UNION ALL SELECT 'Amazon', 'raw', sum(item_price) FROM amazon_orders
    UNION ALL SELECT 'TikTok', 'raw', sum(gross_sales) FROM tiktok_orders
    UNION ALL SELECT 'Shopify', 'removed', subtotal
    FROM shopify_orders WHERE coalesce(financial_status, 'voided') = 'voided'
    UNION ALL SELECT 'Amazon', 'removed', item_price FROM amazon_orders
    UNION ALL SELECT 'Amazon', 'removed', -item_price FROM clean_amazon
    UNION ALL SELECT 'TikTok', 'conversion', gross_sales FROM clean_tiktok
    UNION ALL SELECT 'TikTok', 'conversion', -gross_sales FROM tiktok_orders
    UNION ALL SELECT platform, 'fact', gross_sales FROM fact_orders
    UNION ALL SELECT platform, 'undated', gross_sales FROM fact_orders WHERE order_date_utc IS NULL
    UNION ALL SELECT platform, 'unmapped', gross_sales FROM fact_orders WHERE product_id IS NULL
    UNION ALL SELECT platform, 'daily', gmv FROM daily_sales_summary
    UNION ALL SELECT platform, 'product', gmv FROM product_performance
)
SELECT
    platform,
    coalesce(sum(amount) FILTER (step = 'raw'), 0)::DECIMAL(18, 2) AS raw_gmv,
    coalesce(sum(amount) FILTER (step = 'removed'), 0)::DECIMAL(18, 2) AS removed_gmv,
    coalesce(sum(amount) FILTER (step = 'conversion'), 0)::DECIMAL(18, 2) AS conversion_change,
    coalesce(sum(amount) FILTER (step = 'fact'), 0)::DECIMAL(18, 2) AS fact_gmv,
    coalesce(sum(amount) FILTER (step = 'undated'), 0)::DECIMAL(18, 2) AS undated_gmv,
    coalesce(sum(amount) FILTER (step = 'daily'), 0)::DECIMAL(18, 2) AS daily_mart_gmv,
    coalesce(sum(amount) FILTER (step = 'unmapped'), 0)::DECIMAL(18, 2) AS unmapped_gmv,
    coalesce(sum(amount) FILTER (step = 'product'), 0)::DECIMAL(18, 2) AS product_mart_gmv
FROM amounts
GROUP BY platform
