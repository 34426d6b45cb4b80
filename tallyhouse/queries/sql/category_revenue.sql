WITH categories AS (
    SELECT
        category, count(DISTINCT product_id) AS products, sum(units_sold)::BIGINT AS units_sold,
        sum(gmv)::DECIMAL(18, 2) AS gmv
    FROM product_performance
    GROUP BY category
)
SELECT *, round(100 * gmv / nullif(sum(gmv) OVER (), 0) * (1 + 1e-14), 2) AS share_pct FROM categories
