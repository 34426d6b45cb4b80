SELECT strftime(order_date_utc, '%Y-%m') AS order_month, product_id, platform, count(*) AS refund_count
FROM refunded_lines
GROUP BY ALL
