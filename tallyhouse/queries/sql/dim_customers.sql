SELECT customer_email, billing_name AS customer_name, billing_city AS city,
    billing_province AS state, billing_zip AS zip_code
FROM clean_shopify
WHERE customer_email <> 'unknown'
QUALIFY row_number() OVER (
    PARTITION BY customer_email ORDER BY order_date_utc, billing_name, billing_city, billing_province, billing_zip
) = 1
