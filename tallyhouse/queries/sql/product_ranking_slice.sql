WITH sold AS (
    SELECT product_id, count(*) AS line_count, coalesce(sum(gross_sales), 0)::DECIMAL(18, 2) AS gmv
    FROM fact_orders
    WHERE year(order_date_utc) = 2025 AND platform IN ('Shopify', 'TikTok')
    GROUP BY product_id
)
SELECT
    product_id, product_name, (row_number() OVER ranking)::INTEGER AS position, line_count, gmv,
    round(100 * sum(gmv) OVER ranking / nullif(sum(gmv) OVER (), 0) * (1 + 1e-14), 2) AS cumulative_pct
FROM sold
JOIN product_master USING (product_id)
WINDOW ranking AS (ORDER BY gmv DESC, product_id)
