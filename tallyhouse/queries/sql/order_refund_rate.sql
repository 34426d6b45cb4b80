WITH lines AS (
    SELECT
        strftime(order_date_utc, '%Y-%m') AS order_month, platform, product_id, order_id,
        order_status IN ('refunded', 'Cancelled') OR platform = 'TikTok' AND order_id IN (
            SELECT related_order_id FROM tiktok_adjustments WHERE adjustment_type = 'Refund'
        ) AS refunded
    FROM fact_orders
), grains AS (
    SELECT 'product' AS grain, * FROM lines WHERE product_id IS NOT NULL
    UNION ALL
    SELECT 'platform', * REPLACE (NULL AS product_id) FROM lines
)
SELECT
    grain, order_month, platform, product_id,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT order_id) FILTER (refunded) AS refunded_orders,
    round(100 * refunded_orders / total_orders * (1 + 1e-14), 2) AS refund_rate_pct
FROM grains
GROUP BY grain, order_month, platform, product_id
