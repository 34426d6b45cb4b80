SELECT
    cohort_month, months_since_first,
    count(DISTINCT customer_email) AS active_customers,
    count(*) AS order_count,
    sum(gross_sales)::DECIMAL(18, 2) AS cohort_revenue,
    cohort_size,
    round(100 * active_customers / cohort_size * (1 + 1e-14), 2) AS retention_rate_pct
FROM assign_cohort
JOIN cohort_sizes USING (cohort_month)
GROUP BY cohort_month, months_since_first, cohort_size
