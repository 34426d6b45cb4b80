WITH settled AS (
    SELECT
        platform, order_id,
        count(*) AS financial_rows,
        sum(coalesce(gross_revenue, 0))::DECIMAL(18, 2) AS gross_revenue,
        sum(
            coalesce(platform_fee, 0) + coalesce(fulfillment_fee, 0) + coalesce(affiliate_commission, 0)
        )::DECIMAL(18, 2) AS total_fees,
        sum(coalesce(net_revenue, 0))::DECIMAL(18, 2) AS net_revenue
    FROM fact_financials
    GROUP BY platform, order_id
)
SELECT
    platform, order_id, order_date_utc, gross_sales, coalesce(financial_rows, 0) AS financial_rows,
    gross_revenue, total_fees, net_revenue,
    CASE WHEN gross_revenue > 0 THEN round(100 * net_revenue / gross_revenue * (1 + 1e-14), 2) END AS net_margin_pct
FROM order_headers
LEFT JOIN settled USING (platform, order_id)
