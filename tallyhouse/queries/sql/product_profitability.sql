WITH totals AS (
    SELECT product_id, platform, count(*) AS financial_rows,
        coalesce(sum(gross_revenue), 0)::DECIMAL(18, 2) AS gross_revenue,
        sum(
            coalesce(platform_fee, 0) + coalesce(fulfillment_fee, 0) + coalesce(affiliate_commission, 0)
        )::DECIMAL(18, 2) AS total_fees,
        coalesce(sum(net_revenue), 0)::DECIMAL(18, 2) AS net_revenue
    FROM fact_financials
    GROUP BY ALL
), margins AS (
    SELECT *, if(gross_revenue > 0, round(100 * net_revenue / gross_revenue * (1 + 1e-14), 2), NULL) AS net_margin_pct
    FROM totals
)
SELECT margins.*, round(max(net_margin_pct) OVER (PARTITION BY product_id) - net_margin_pct, 2) AS margin_gap_pct,
    product_name, category
FROM margins JOIN dim_products USING (product_id)
