SELECT
    platform,
    count(*) AS financial_rows,
    sum(gross_revenue)::DECIMAL(18, 2) AS gross_revenue,
    sum(platform_fee)::DECIMAL(18, 2) AS platform_fees,
    sum(fulfillment_fee)::DECIMAL(18, 2) AS fulfillment_fees,
    sum(affiliate_commission)::DECIMAL(18, 2) AS affiliate_costs,
    sum(net_revenue)::DECIMAL(18, 2) AS net_revenue
FROM fact_financials
GROUP BY platform
