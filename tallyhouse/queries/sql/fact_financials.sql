SELECT
    order_name AS order_id, 'Shopify' AS platform, order_date_utc, product_id, subtotal AS gross_revenue,
    0 AS platform_fee, 0 AS fulfillment_fee, 0 AS affiliate_commission, subtotal AS net_revenue
FROM clean_shopify
UNION ALL
SELECT
    order_id, 'Amazon', order_date_utc,
    (SELECT min(product_id) FROM product_master WHERE amazon_sku = nullif(item.sku, '')),
    item_revenue, referral_fee, fba_fee, 0, net_revenue
FROM amazon_settlement_wide AS item
LEFT JOIN clean_amazon ON amazon_order_id = order_id
UNION ALL
SELECT
    order_id, 'TikTok', order_date_utc, product_id, net_sales, (transaction_fee + referral_fee)::DECIMAL(18, 2), 0,
    affiliate_commission, settlement_amount
FROM clean_tiktok
