WITH months AS (
    SELECT DISTINCT platform, (order_month || '-01')::DATE AS first_day FROM daily_sales_summary
), calendar AS (
    SELECT platform, first_day,
        unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY))::DATE AS order_day
    FROM months
), days AS (
    SELECT calendar.*, coalesce(gmv, 0)::DECIMAL(18, 2) AS gmv
    FROM calendar
    LEFT JOIN daily_sales_summary AS mart ON mart.platform = calendar.platform AND order_date::DATE = order_day
), sums AS (
    SELECT
        *,
        sum(gmv) OVER (PARTITION BY platform, first_day ORDER BY order_day) AS this_month,
        sum(gmv) OVER (PARTITION BY platform ORDER BY order_day RANGE INTERVAL 6 DAY PRECEDING) AS one_week,
        sum(gmv) OVER (
            PARTITION BY platform ORDER BY order_day
            RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) AS four_weeks
    FROM days
)
SELECT
    platform, order_day, gmv,
    this_month::DECIMAL(18, 2) AS month_to_date,
    round(one_week / 7 * (1 + 1e-14), 2)::DECIMAL(18, 2) AS avg_7d,
    round(coalesce(four_weeks, 0) / 28 * (1 + 1e-14), 2)::DECIMAL(18, 2) AS baseline,
    CASE
        WHEN baseline > 0 AND gmv > 2 * baseline THEN 'spike'
        WHEN baseline > 0 AND 2 * gmv < baseline THEN 'drop'
        ELSE 'normal'
    END AS flag
FROM sums
