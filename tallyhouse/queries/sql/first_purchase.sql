SELECT customer_email, strftime(min(order_date_utc), '%Y-%m') AS cohort_month
FROM identified_orders
GROUP BY customer_email
