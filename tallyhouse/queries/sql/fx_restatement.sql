WITH lines AS (
    SELECT *, try_strptime(order_date, '%m/%d/%Y')::DATE AS order_day, if(currency = 'CAD', 0.74, 1) AS old_rate
    FROM tiktok_orders
    WHERE regexp_full_match(order_date, '\d\d/\d\d/\d{4}') AND order_day IS NOT NULL
), rated AS (
    SELECT *,
        (SELECT arg_max(usd_rate, rate_date) FROM fx_rates
            WHERE currency = lines.currency AND currency <> 'USD' AND rate_date <= order_day) AS found
    FROM lines
), versions AS (
    SELECT
        strftime(order_day, '%Y-%m') AS order_month, version,
        count(found) AS restated_lines,
        count(*) FILTER (found IS NULL AND currency IS DISTINCT FROM 'USD') AS unrated_lines,
        sum(round(gross_sales * rate, 2))::DECIMAL(18, 2) AS gmv,
        (sum(round(transaction_fee * rate, 2) + round(referral_fee * rate, 2))
            + sum(round(affiliate_commission * rate, 2)))::DECIMAL(18, 2) AS fees,
        sum(round(settlement_amount * rate, 2))::DECIMAL(18, 2) AS net
    FROM (
        SELECT *, 'before' AS version, old_rate AS rate FROM rated
        UNION ALL
        SELECT *, 'after', coalesce(found, old_rate) FROM rated
    )
    GROUP BY ALL
)
SELECT
    order_month, old.restated_lines, old.unrated_lines, old.gmv AS gmv_before, new.gmv AS gmv_after,
    old.fees AS fees_before, new.fees AS fees_after, old.net AS net_before, new.net AS net_after
FROM versions AS old JOIN versions AS new USING (order_month)
WHERE old.version = 'before' AND new.version = 'after'
