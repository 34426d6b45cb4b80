SELECT
    year(order_date_utc) || '-Q' || quarter(order_date_utc) AS order_quarter,
    platform,
    CASE WHEN regexp_full_match(state, ' *[A-Za-z]{2} *') THEN upper(trim(state)) ELSE 'unknown' END AS state,
    count(DISTINCT order_id) AS unique_orders,
    coalesce(sum(gross_sales), 0)::DECIMAL(18, 2) AS gmv,
    coalesce(sum(discount_amount), 0)::DECIMAL(18, 2) AS discounts,
    coalesce(sum(shipping), 0)::DECIMAL(18, 2) AS shipping,
    coalesce(sum(tax), 0)::DECIMAL(18, 2) AS tax
FROM fact_orders
WHERE order_date_utc IS NOT NULL AND coalesce(order_status, '') NOT IN ('refunded', 'Cancelled')
GROUP BY 1, 2, 3
