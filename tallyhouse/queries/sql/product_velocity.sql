WITH windows AS (
    SELECT *, date_trunc('week', order_date_utc)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM fact_orders
    WHERE order_date_utc IS NOT NULL AND product_id IS NOT NULL
)
SELECT
    window_start, window_start + 28 AS window_end, product_id,
    count(*) AS line_count,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    coalesce(sum(gross_sales), 0)::DECIMAL(18, 2) AS gmv
FROM windows
GROUP BY ALL
