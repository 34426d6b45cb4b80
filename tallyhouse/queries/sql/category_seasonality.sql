WITH sales AS (
    SELECT category, right(order_month, 2)::INTEGER AS sold_in, gmv
    FROM product_performance
    WHERE left(order_month, 4) IN ('2024', '2025')
), calendar AS (
    SELECT category, unnest(range(1, 13))::INTEGER AS month_of_year FROM (SELECT DISTINCT category FROM sales)
), months AS (
    SELECT calendar.category, month_of_year, coalesce(sum(gmv), 0)::DECIMAL(18, 2) AS gmv
    FROM calendar
    LEFT JOIN sales ON sales.category IS NOT DISTINCT FROM calendar.category AND sold_in = month_of_year
    GROUP BY ALL
)
SELECT
    *,
    round(1200 * gmv / nullif(sum(gmv) OVER (PARTITION BY category), 0) * (1 + 1e-14), 2) AS seasonal_index,
    row_number() OVER (PARTITION BY category ORDER BY gmv DESC, month_of_year) = 1 AS is_peak
FROM months
