WITH active AS (
    SELECT customer_email, date_trunc('month', order_date_utc)::DATE AS first_day,
        coalesce(sum(gross_sales), 0) AS spent
    FROM identified_orders
    GROUP BY ALL
), carried AS (
    SELECT * REPLACE ((first_day + INTERVAL 1 MONTH)::DATE AS first_day) FROM active
)
SELECT strftime(first_day, '%Y-%m') AS order_month,
    CASE
        WHEN active.spent IS NULL THEN 'lapsed'
        WHEN carried.spent IS NOT NULL THEN 'retained'
        WHEN order_month = cohort_month THEN 'new'
        ELSE 'reactivated'
    END AS stage,
    count(*) AS customers,
    sum(coalesce(active.spent, carried.spent))::DECIMAL(18, 2) AS gmv
FROM active
FULL JOIN carried USING (customer_email, first_day)
JOIN first_purchase USING (customer_email)
WHERE active.spent IS NOT NULL OR first_day < (SELECT max(first_day) FROM active)
GROUP BY ALL
