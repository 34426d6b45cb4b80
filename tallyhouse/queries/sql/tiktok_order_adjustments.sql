WITH payouts AS (
    SELECT
        order_id, min(order_date_utc) AS order_date_utc,
        coalesce(sum(settlement_amount), 0)::DECIMAL(18, 2) AS settlement_amount
    FROM clean_tiktok
    GROUP BY order_id
)
SELECT
    order_id, order_date_utc, settlement_amount,
    count(related_order_id) AS adjustment_count,
    count(*) FILTER (adjustment_type = 'Refund') AS refund_count,
    coalesce(sum(dollars) FILTER (adjustment_type = 'Refund'), 0)::DECIMAL(18, 2) AS refund_usd,
    coalesce(sum(dollars) FILTER (adjustment_type IS DISTINCT FROM 'Refund'), 0)::DECIMAL(18, 2) AS correction_usd,
    (settlement_amount + refund_usd + correction_usd)::DECIMAL(18, 2) AS adjusted_settlement
FROM payouts
LEFT JOIN distinct_adjustments ON related_order_id = order_id
GROUP BY order_id, order_date_utc, settlement_amount
