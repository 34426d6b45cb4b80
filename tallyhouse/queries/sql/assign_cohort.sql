SELECT *, date_diff('month', (cohort_month || '-01')::DATE, order_date_utc::DATE)::INTEGER AS months_since_first
FROM identified_orders
JOIN first_purchase USING (customer_email)
