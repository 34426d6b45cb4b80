SELECT
    platform,
    sum(gross_revenue)::DECIMAL(18, 2) AS gross_revenue,
    sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
    round(avg(fee_ratio_pct::DECIMAL(18, 2)) * (1 + 1e-14), 2) AS avg_fee_ratio_pct,
    round(avg(net_margin_pct::DECIMAL(18, 2)) * (1 + 1e-14), 2) AS avg_net_margin_pct
FROM channel_analysis
GROUP BY platform
