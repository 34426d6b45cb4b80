WITH clean AS (
    SELECT 'Shopify' AS platform, paid_at AS date_text, order_date_utc,
        NULL AS currency, lineitem_sku AS sku, product_id
    FROM clean_shopify
    UNION ALL
    SELECT 'Amazon', purchase_date, order_date_utc, NULL, sku, product_id FROM clean_amazon
    UNION ALL
    SELECT 'TikTok', order_date, order_date_utc, original_currency, sku_id, product_id FROM clean_tiktok
), landed AS (
    SELECT 'Shopify' AS platform, count(*) AS raw_rows FROM shopify_orders
    UNION ALL
    SELECT 'Amazon', count(*) FROM amazon_orders
    UNION ALL
    SELECT 'TikTok', count(*) FROM tiktok_orders
)
SELECT
    landed.platform, raw_rows,
    raw_rows - count(clean.platform) AS removed_rows,
    count(clean.platform) AS clean_rows,
    count(clean.platform) FILTER (coalesce(date_text, '') = '') AS missing_dates,
    count(*) FILTER (date_text <> '' AND order_date_utc IS NULL) AS failed_dates,
    count(*) FILTER (currency = 'CAD') AS converted_rows,
    count(clean.platform) FILTER (coalesce(sku, '') = '') AS missing_skus,
    count(*) FILTER (sku <> '' AND product_id IS NULL) AS unknown_skus
FROM landed
LEFT JOIN clean ON clean.platform = landed.platform
GROUP BY landed.platform, raw_rows
