WITH sold AS (
    SELECT
        product_id, platform, sum(quantity)::BIGINT AS units,
        round(sum(gross_sales) / sum(quantity) * (1 + 1e-14), 2)::DECIMAL(18, 2) AS price
    FROM fact_orders
    WHERE quantity > 0 AND gross_sales IS NOT NULL
    GROUP BY product_id, platform
)
SELECT
    product_id, base_price_usd,
    coalesce(max(units) FILTER (platform = 'Shopify'), 0) AS shopify_units,
    coalesce(max(units) FILTER (platform = 'Amazon'), 0) AS amazon_units,
    coalesce(max(units) FILTER (platform = 'TikTok'), 0) AS tiktok_units,
    max(price) FILTER (platform = 'Shopify') AS shopify_price,
    max(price) FILTER (platform = 'Amazon') AS amazon_price,
    max(price) FILTER (platform = 'TikTok') AS tiktok_price,
    CASE WHEN count(price) > 1 THEN max(price) - min(price) END::DECIMAL(18, 2) AS price_spread,
    first(platform ORDER BY units DESC, platform) AS lead_platform
FROM product_master
LEFT JOIN sold USING (product_id)
GROUP BY product_id, base_price_usd
