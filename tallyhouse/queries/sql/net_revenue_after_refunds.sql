WITH amounts AS (
    SELECT
        order_date_utc, platform, gross_sales,
        CASE WHEN order_status IN ('refunded', 'Cancelled') THEN -gross_sales END AS refund
    FROM fact_orders
    UNION ALL BY NAME
    SELECT order_date_utc, platform, platform_fee, fulfillment_fee, affiliate_commission FROM fact_financials
    UNION ALL BY NAME
    SELECT order_date_utc, 'TikTok' AS platform, refund_usd AS refund FROM tiktok_order_adjustments
), periods AS (
    SELECT 'day' AS grain, strftime(order_date_utc, '%Y-%m-%d') AS period, * FROM amounts
    UNION ALL
    SELECT 'month', strftime(order_date_utc, '%Y-%m'), * FROM amounts
)
SELECT
    grain, period, platform,
    coalesce(sum(gross_sales), 0)::DECIMAL(18, 2) AS gmv,
    coalesce(sum(platform_fee), 0)::DECIMAL(18, 2) AS platform_fees,
    coalesce(sum(fulfillment_fee), 0)::DECIMAL(18, 2) AS fulfillment_fees,
    coalesce(sum(affiliate_commission), 0)::DECIMAL(18, 2) AS creator_commissions,
    coalesce(sum(refund), 0)::DECIMAL(18, 2) AS refunds,
    (gmv + platform_fees + fulfillment_fees + creator_commissions + refunds)::DECIMAL(18, 2) AS net_revenue
FROM periods
GROUP BY grain, period, platform
