WITH placed AS (
    SELECT order_id, customer_email, min(order_date_utc) AS order_date_utc FROM identified_orders GROUP BY ALL
)
SELECT placed.*, history.* EXCLUDE (customer_email)
FROM placed
LEFT JOIN customer_address_history AS history
    ON history.customer_email = placed.customer_email
    AND valid_from <= order_date_utc
    AND (valid_to IS NULL OR order_date_utc < valid_to)
