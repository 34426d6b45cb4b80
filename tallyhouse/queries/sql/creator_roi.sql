SELECT
    strftime(order_date_utc, '%Y-%m') AS order_month,
    affiliate_creator,
    count(DISTINCT order_id) AS unique_orders,
    sum(gross_sales)::DECIMAL(18, 2) AS gmv,
    abs(sum(affiliate_commission))::DECIMAL(18, 2) AS commission,
    round(gmv / nullif(commission, 0) * (1 + 1e-14), 2) AS roi
FROM clean_tiktok
WHERE order_date_utc IS NOT NULL AND affiliate_creator <> ''
GROUP BY order_month, affiliate_creator
