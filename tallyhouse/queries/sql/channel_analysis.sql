WITH months AS (
    SELECT
        platform,
        strftime(order_date_utc, '%Y-%m') AS order_month,
        count(*) AS order_count,
        sum(gross_revenue)::DECIMAL(18, 2) AS gross_revenue,
        sum(platform_fee)::DECIMAL(18, 2) AS platform_fees,
        sum(fulfillment_fee)::DECIMAL(18, 2) AS fulfillment_fees,
        sum(affiliate_commission)::DECIMAL(18, 2) AS affiliate_costs,
        sum(net_revenue)::DECIMAL(18, 2) AS net_revenue
    FROM fact_financials
    WHERE order_date_utc IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (platform_fees + fulfillment_fees + affiliate_costs)::DECIMAL(18, 2) AS total_fees,
    round(100 * abs(total_fees) / nullif(gross_revenue, 0) * (1 + 1e-14), 2) AS fee_ratio_pct,
    round(100 * net_revenue / nullif(gross_revenue, 0) * (1 + 1e-14), 2) AS net_margin_pct
FROM months
