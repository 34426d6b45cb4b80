WITH lines (platform, sku, sales) AS (
    SELECT 'Shopify', lineitem_sku, subtotal FROM clean_shopify
    UNION ALL SELECT 'Amazon', sku, item_price FROM clean_amazon
    UNION ALL SELECT 'TikTok', sku_id, gross_sales FROM clean_tiktok
), listed (platform, sku, product_id) AS (
    SELECT 'Shopify', shopify_sku, product_id FROM product_master
    UNION ALL SELECT 'Amazon', amazon_sku, product_id FROM product_master
    UNION ALL SELECT 'TikTok', tiktok_sku, product_id FROM product_master
), sold AS (
    SELECT platform, coalesce(sku, '') AS sku, count(*) AS line_count, coalesce(sum(sales), 0)::DECIMAL(18, 2) AS gmv
    FROM lines
    GROUP BY 1, 2
), matched AS (
    SELECT
        sold.*,
        count(*) FILTER (listed.sku = sold.sku) AS exact_matches,
        min(product_id) FILTER (listed.sku = sold.sku) AS exact_product,
        min(product_id) AS loose_product
    FROM sold
    LEFT JOIN listed ON listed.platform = sold.platform AND sold.sku <> ''
        AND translate(trim(listed.sku, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            = translate(trim(sold.sku, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    GROUP BY ALL
)
SELECT
    platform, sku,
    CASE
        WHEN sku = '' THEN 'missing'
        WHEN exact_matches > 1 THEN 'ambiguous'
        WHEN loose_product IS NOT NULL THEN 'variant'
        ELSE 'unknown'
    END AS issue,
    coalesce(exact_product, loose_product) AS suggested_product_id,
    line_count, gmv
FROM matched
WHERE exact_matches <> 1
