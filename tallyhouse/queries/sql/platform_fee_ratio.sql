WITH sales AS (
    SELECT strftime(order_date_utc, '%Y-%m') AS order_month, platform, sum(gross_sales) AS sold
    FROM fact_orders
    GROUP BY ALL
), fees AS (
    SELECT
        strftime(order_date_utc, '%Y-%m') AS order_month, platform,
        -sum(coalesce(platform_fee, 0) + coalesce(fulfillment_fee, 0) + coalesce(affiliate_commission, 0)) AS charged
    FROM fact_financials
    GROUP BY ALL
)
SELECT
    order_month, platform,
    coalesce(sold, 0)::DECIMAL(18, 2) AS gmv,
    coalesce(charged, 0)::DECIMAL(18, 2) AS total_fees,
    round(100 * total_fees / nullif(gmv, 0) * (1 + 1e-14), 2) AS fee_ratio_pct
FROM sales
FULL JOIN fees USING (order_month, platform)
WHERE order_month IS NOT NULL
