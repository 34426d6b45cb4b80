WITH early_lines (platform, order_date_utc, sales) AS (
    SELECT 'Shopify', order_date_utc, subtotal FROM clean_shopify WHERE loaded_at < TIMESTAMPTZ '2025-12-01 00:00:00+00'
    UNION ALL
    SELECT 'TikTok', order_date_utc, gross_sales
    FROM clean_tiktok WHERE loaded_at < TIMESTAMPTZ '2025-12-01 00:00:00+00'
    UNION ALL
    SELECT 'Amazon', order_date_utc, item_price
    FROM dated_amazon_reports AS report
    WHERE loaded_at < TIMESTAMPTZ '2025-12-01 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY amazon_order_id ORDER BY order_date_utc NULLS LAST, loaded_at DESC, report
    ) = 1
), early AS (
    SELECT strftime(order_date_utc, '%Y-%m-%d') AS order_date, platform,
        count(*) AS line_count, sum(sales)::DECIMAL(18, 2) AS sold
    FROM early_lines
    WHERE order_date_utc IS NOT NULL
    GROUP BY ALL
)
SELECT
    order_date, platform,
    coalesce(line_count, 0) AS lines_before, coalesce(order_count, 0) AS lines_after,
    sold AS gmv_before, gmv AS gmv_after,
    CASE
        WHEN line_count IS NULL THEN 'added'
        WHEN order_count IS NULL THEN 'removed'
        WHEN line_count <> order_count OR sold IS DISTINCT FROM gmv THEN 'restated'
        ELSE 'same'
    END AS change
FROM early
FULL JOIN daily_sales_summary USING (order_date, platform)
