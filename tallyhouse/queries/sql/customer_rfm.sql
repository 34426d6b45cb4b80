WITH buyers AS (
    SELECT
        customer_email,
        (max(max(order_date_utc)::DATE) OVER () - max(order_date_utc)::DATE)::INTEGER AS recency_days,
        count(DISTINCT order_id) AS frequency,
        coalesce(sum(gross_sales), 0)::DECIMAL(18, 2) AS monetary
    FROM identified_orders
    GROUP BY customer_email
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
