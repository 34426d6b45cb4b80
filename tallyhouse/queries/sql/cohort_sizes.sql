SELECT cohort_month, count(*) AS cohort_size FROM first_purchase GROUP BY cohort_month
