WITH amounts AS (
    SELECT platform, period, gmv, refunds, platform_fees + fulfillment_fees + creator_commissions AS marketplace_fees
    FROM net_revenue_after_refunds WHERE grain = 'month'
    UNION ALL BY NAME
    SELECT 'Shopify' AS platform, order_month AS period, processing_fees FROM shopify_processing_fees
    UNION ALL BY NAME
    SELECT platform, strftime(order_date_utc, '%Y-%m') AS period, -discount_amount AS discounts
    FROM fact_orders WHERE coalesce(order_status, '') NOT IN ('refunded', 'Cancelled')
    UNION ALL BY NAME
    SELECT 'TikTok' AS platform, strftime(order_date_utc, '%Y-%m') AS period, correction_usd AS corrections
    FROM tiktok_order_adjustments
), periods AS (
    SELECT platform, period, coalesce(sum(COLUMNS(* EXCLUDE (platform, period))), 0)::DECIMAL(18, 2)
    FROM (SELECT * FROM amounts UNION ALL SELECT * REPLACE ('all' AS period) FROM amounts)
    GROUP BY platform, period
)
SELECT
    platform, period, gmv, discounts, marketplace_fees, processing_fees, refunds, corrections,
    (gmv + discounts + marketplace_fees + processing_fees + refunds + corrections)::DECIMAL(18, 2) AS net_revenue,
    if(gmv > 0, round(-100 * (marketplace_fees + processing_fees) / gmv * (1 + 1e-14), 2), NULL) AS fee_ratio_pct,
    if(gmv > 0, round(100 * net_revenue / gmv * (1 + 1e-14), 2), NULL) AS net_margin_pct
FROM periods
