WITH placed AS (
    SELECT customer_email, min(order_date_utc)::DATE AS order_day
    FROM identified_orders GROUP BY customer_email, order_id
), buyers AS (
    SELECT list(order_day ORDER BY order_day) AS order_days FROM placed GROUP BY customer_email
), waits AS (
    SELECT
        len(order_days) > 1 AS came_back,
        (coalesce(order_days[2], (SELECT max(order_date_utc)::DATE FROM identified_orders)) - order_days[1]) // 7
            AS waited
    FROM buyers
), weeks AS (
    SELECT
        week_number,
        count(*) AS at_risk,
        count(*) FILTER (waited = week_number AND came_back) AS reordered,
        count(*) FILTER (waited = week_number AND NOT came_back) AS censored
    FROM (SELECT *, unnest(generate_series(0, waited))::INTEGER AS week_number FROM waits)
    GROUP BY week_number
)
SELECT *, product(1 - reordered / at_risk) OVER (ORDER BY week_number) AS survival FROM weeks
