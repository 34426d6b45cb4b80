SELECT
    order_month, platform, monthly_gmv AS gmv,
    (sum(monthly_gmv) OVER (PARTITION BY order_month))::DECIMAL(18, 2) AS month_gmv,
    round(100 * gmv / nullif(month_gmv, 0) * (1 + 1e-14), 2) AS share_pct
FROM monthly_gmv
