WITH periods AS (
    SELECT 'month' AS grain, strftime(order_date_utc, '%Y-%m') AS period, * FROM fact_orders
    UNION ALL
    SELECT 'quarter', year(order_date_utc) || '-Q' || quarter(order_date_utc), * FROM fact_orders
), totals AS (
    SELECT grain, period, product_id, sum(gross_sales)::DECIMAL(18, 2) AS revenue, sum(quantity)::BIGINT AS units_sold
    FROM periods
    WHERE period IS NOT NULL
    GROUP BY ALL
)
SELECT
    grain, period,
    (row_number() OVER (PARTITION BY grain, period ORDER BY revenue DESC NULLS LAST, product_id))::INTEGER AS position,
    product_id, product_name, revenue, units_sold
FROM totals
JOIN product_master USING (product_id)
QUALIFY position <= 5
