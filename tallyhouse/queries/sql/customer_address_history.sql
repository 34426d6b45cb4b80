WITH sightings AS (
    SELECT
        customer_email, order_date_utc,
        min({'city': billing_city, 'state': billing_province, 'zip_code': billing_zip}) AS address
    FROM clean_shopify
    WHERE order_date_utc IS NOT NULL AND customer_email <> 'unknown'
        AND coalesce(billing_city, billing_province, billing_zip) IS NOT NULL
    GROUP BY ALL
), moves AS (
    SELECT * FROM sightings
    QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY customer_email ORDER BY order_date_utc)
)
SELECT
    customer_email, (row_number() OVER timeline)::INTEGER AS version, address.city, address.state, address.zip_code,
    order_date_utc AS valid_from, lead(order_date_utc) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM moves
WINDOW timeline AS (PARTITION BY customer_email ORDER BY order_date_utc)
