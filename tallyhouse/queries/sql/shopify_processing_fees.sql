SELECT
    strftime(order_date_utc, '%Y-%m') AS order_month,
    count(*) AS unique_orders,
    count(*) FILTER (total > 0) AS charged_orders,
    coalesce(sum(gross_sales), 0)::DECIMAL(18, 2) AS gross_revenue,
    coalesce(-sum(round(total * 0.029 + 0.30, 2)) FILTER (total > 0), 0)::DECIMAL(18, 2) AS processing_fees,
    (gross_revenue + processing_fees)::DECIMAL(18, 2) AS net_revenue,
    round(100 * net_revenue / nullif(gross_revenue, 0) * (1 + 1e-14), 2) AS net_margin_pct
FROM order_headers
WHERE platform = 'Shopify'
GROUP BY order_month
