SELECT
    cohort_month, cohort_size,
    max(retention_rate_pct) FILTER (months_since_first = 0) AS m0,
    max(retention_rate_pct) FILTER (months_since_first = 1) AS m1,
    max(retention_rate_pct) FILTER (months_since_first = 2) AS m2,
    max(retention_rate_pct) FILTER (months_since_first = 3) AS m3,
    max(retention_rate_pct) FILTER (months_since_first = 4) AS m4,
    max(retention_rate_pct) FILTER (months_since_first = 5) AS m5,
    max(retention_rate_pct) FILTER (months_since_first = 6) AS m6,
    max(retention_rate_pct) FILTER (months_since_first = 7) AS m7,
    max(retention_rate_pct) FILTER (months_since_first = 8) AS m8,
    max(retention_rate_pct) FILTER (months_since_first = 9) AS m9,
    max(retention_rate_pct) FILTER (months_since_first = 10) AS m10,
    max(retention_rate_pct) FILTER (months_since_first = 11) AS m11,
    max(retention_rate_pct) FILTER (months_since_first = 12) AS m12
FROM customer_cohort
GROUP BY cohort_month, cohort_size
