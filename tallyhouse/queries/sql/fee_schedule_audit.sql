WITH checks (platform, order_id, sku, fee_kind, fee, lowest, highest) AS (
    SELECT 'Amazon', order_id, sku, 'referral_fee', referral_fee, item_revenue * 0.15, item_revenue * 0.15
    FROM amazon_settlement_wide
    WHERE item_revenue > 0
    UNION ALL
    SELECT 'Amazon', order_id, item.sku, 'fba_fee', fba_fee, quantity * 3.00, quantity * 6.50
    FROM amazon_settlement_wide AS item
    JOIN clean_amazon ON amazon_order_id = order_id AND clean_amazon.sku = item.sku
    WHERE item_revenue > 0 AND fba_fee <> 0 AND quantity > 0
    UNION ALL
    SELECT 'TikTok', order_id, sku_id, 'transaction_fee', transaction_fee, net_sales * 0.02, net_sales * 0.02
    FROM clean_tiktok
    WHERE net_sales > 0
    UNION ALL
    SELECT 'TikTok', order_id, sku_id, 'referral_fee', referral_fee, net_sales * 0.05, net_sales * 0.05
    FROM clean_tiktok
    WHERE net_sales > 0
    UNION ALL
    SELECT
        'TikTok', order_id, sku_id, 'affiliate_commission', affiliate_commission,
        if(affiliate_creator <> '', net_sales * 0.10, 0), if(affiliate_creator <> '', net_sales * 0.20, 0)
    FROM clean_tiktok
    WHERE net_sales > 0
)
SELECT
    platform, order_id, sku, fee_kind, -fee AS charged,
    round(lowest, 2)::DECIMAL(18, 2) AS allowed_min,
    round(highest, 2)::DECIMAL(18, 2) AS allowed_max
FROM checks
WHERE charged < allowed_min - 0.02 OR charged > allowed_max + 0.02
