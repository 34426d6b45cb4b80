WITH facts AS (
    SELECT platform, order_date_utc, platform || ' ' || order_id AS order_key, gross_sales, total,
        order_status IN ('refunded', 'Cancelled') OR platform = 'TikTok' AND order_id IN (
            SELECT related_order_id FROM tiktok_adjustments WHERE adjustment_type = 'Refund'
        ) AS refunded
    FROM fact_orders
    UNION ALL BY NAME
    SELECT platform, order_date_utc, gross_revenue, net_revenue,
        coalesce(platform_fee, 0) + coalesce(fulfillment_fee, 0) + coalesce(affiliate_commission, 0) AS fees
    FROM fact_financials
), weeks AS (
    SELECT coalesce(platform, 'All') AS platform, date_trunc('week', order_date_utc)::DATE AS week_start,
        sum(gross_sales)::DECIMAL(18, 2) AS gmv,
        count(DISTINCT order_key)::DECIMAL(18, 2) AS orders,
        round(sum(total) / nullif(count(DISTINCT order_key), 0) * (1 + 1e-14), 2)::DECIMAL(18, 2) AS aov,
        sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
        round(100 * count(DISTINCT order_key) FILTER (refunded) / nullif(orders, 0) * (1 + 1e-14), 2)::DECIMAL(18, 2)
            AS refund_rate_pct,
        round(-100 * coalesce(sum(fees), 0) / nullif(gmv, 0) * (1 + 1e-14), 2)::DECIMAL(18, 2) AS fee_ratio_pct,
        round(100 * sum(net_revenue) / nullif(sum(gross_revenue), 0) * (1 + 1e-14), 2)::DECIMAL(18, 2) AS net_margin_pct
    FROM facts
    WHERE order_date_utc IS NOT NULL
    GROUP BY week_start, ROLLUP (facts.platform)
), cards AS (
    SELECT * FROM weeks UNPIVOT INCLUDE NULLS (
        value FOR card IN (gmv, orders, aov, net_revenue, refund_rate_pct, fee_ratio_pct, net_margin_pct)
    )
    UNION ALL
    SELECT coalesce(platform, 'All'), date_trunc('week', order_date_utc)::DATE AS week_start, 'gmv:' || category,
        sum(gross_sales)::DECIMAL(18, 2)
    FROM fact_orders JOIN product_master USING (product_id)
    WHERE order_date_utc IS NOT NULL AND category IS NOT NULL
    GROUP BY week_start, category, ROLLUP (platform)
)
SELECT this.*, prior.value AS prior_week_value, year_ago.value AS last_year_value,
    round(100 * (this.value - prior.value) / nullif(prior.value, 0) * (1 + 1e-14), 2) AS wow_pct,
    round(100 * (this.value - year_ago.value) / nullif(year_ago.value, 0) * (1 + 1e-14), 2) AS yoy_pct
FROM cards AS this
LEFT JOIN cards AS prior
    ON (prior.platform, prior.card, prior.week_start) = (this.platform, this.card, this.week_start - 7)
LEFT JOIN cards AS year_ago
    ON (year_ago.platform, year_ago.card, year_ago.week_start) = (this.platform, this.card, this.week_start - 364)
