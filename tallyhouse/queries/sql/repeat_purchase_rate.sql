WITH buyers AS (
    SELECT
        year(order_date_utc) || '-Q' || quarter(order_date_utc) AS order_quarter, customer_email,
        count(DISTINCT order_id) AS orders_placed
    FROM identified_orders
    GROUP BY ALL
)
SELECT
    order_quarter,
    count(*) AS customers,
    count(*) FILTER (orders_placed > 1) AS repeat_customers,
    round(100 * repeat_customers / customers * (1 + 1e-14), 2) AS repeat_rate_pct
FROM buyers
GROUP BY order_quarter
