WITH buyers AS (
    SELECT customer_email, min(order_date_utc)::DATE AS first_day, max(order_date_utc)::DATE AS last_day,
        coalesce(sum(gross_sales), 0) AS spent
    FROM identified_orders
    GROUP BY ALL
), entries AS (
    SELECT DISTINCT product_id, buyers.*
    FROM identified_orders JOIN buyers USING (customer_email)
    WHERE order_date_utc::DATE = first_day
)
SELECT product_id, count(*) AS new_customers, count(*) FILTER (last_day > first_day) AS returning_customers,
    round(sum(spent) / count(*) * (1 + 1e-14), 2)::DECIMAL(18, 2) AS spend_per_customer,
    round(100 * returning_customers / new_customers * (1 + 1e-14), 2) AS return_rate_pct,
    product_name, category
FROM entries JOIN dim_products USING (product_id)
GROUP BY product_id, product_name, category
