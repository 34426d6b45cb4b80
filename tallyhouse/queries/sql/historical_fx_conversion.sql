WITH dated AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(order_date, '\d\d/\d\d/\d{4}')
            THEN try_strptime(order_date, '%m/%d/%Y')::DATE END AS order_day
    FROM tiktok_orders
), matched AS (
    SELECT *, (SELECT max(rate_date) FROM fx_rates WHERE currency = dated.currency AND rate_date <= order_day)
        AS rate_date
    FROM dated
), rated AS (
    SELECT * REPLACE (CASE WHEN currency = 'USD' THEN 1 ELSE usd_rate END::DECIMAL(12, 6) AS usd_rate)
    FROM matched
    LEFT JOIN fx_rates USING (currency, rate_date)
)
SELECT
    order_id, order_day, currency, rate_date, usd_rate,
    round(gross_sales * usd_rate, 2)::DECIMAL(18, 2) AS gross_sales_usd,
    round(net_sales * usd_rate, 2)::DECIMAL(18, 2) AS net_sales_usd,
    round(settlement_amount * usd_rate, 2)::DECIMAL(18, 2) AS settlement_usd,
    (gross_sales_usd - round(gross_sales * CASE WHEN currency = 'CAD' THEN 0.74 ELSE 1 END, 2))::DECIMAL(18, 2)
        AS fixed_rate_gap
FROM rated
