SELECT (row_number() OVER (ORDER BY cohort_month, months_since_first))::INTEGER AS position, *
FROM customer_cohort
WHERE months_since_first <= 3
