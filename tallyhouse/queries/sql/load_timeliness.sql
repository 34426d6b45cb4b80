WITH arrivals AS (
    SELECT 'Shopify' AS platform, loaded_at, order_date_utc, subtotal AS sales FROM clean_shopify
    UNION ALL SELECT 'Amazon', loaded_at, order_date_utc, item_price FROM clean_amazon
    UNION ALL SELECT 'TikTok', loaded_at, order_date_utc, gross_sales FROM clean_tiktok
), days AS (
    SELECT platform, (loaded_at AT TIME ZONE 'UTC')::DATE AS load_day, order_date_utc::DATE AS order_day, sales
    FROM arrivals
)
SELECT platform, load_day, count(*) AS line_count,
    count(*) - count(order_day) AS undated_lines,
    count(*) FILTER (load_day - order_day > 7) AS late_lines,
    coalesce(sum(sales) FILTER (load_day - order_day > 7), 0)::DECIMAL(18, 2) AS late_gmv,
    min(order_day) AS earliest_order_day,
    max(order_day) AS latest_order_day
FROM days
GROUP BY ALL
