WITH cohorts AS (
    SELECT *, (cohort_month || '-01')::DATE AS first_day FROM customer_cohort
), horizon AS (
    SELECT DISTINCT
        cohort_month, cohort_size,
        date_diff('month', first_day, max(first_day + to_months(months_since_first)) OVER ()) AS last_offset
    FROM cohorts
), calendar AS (
    SELECT cohort_month, unnest(generate_series(0, last_offset))::INTEGER AS months_since_first, cohort_size
    FROM horizon
), months AS (
    SELECT calendar.*, coalesce(cohort_revenue, 0)::DECIMAL(18, 2) AS revenue
    FROM calendar
    LEFT JOIN cohorts USING (cohort_month, months_since_first)
)
SELECT
    *,
    (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since_first))::DECIMAL(18, 2) AS cumulative_revenue,
    round(cumulative_revenue / cohort_size * (1 + 1e-14), 2)::DECIMAL(18, 2) AS value_per_customer
FROM months
