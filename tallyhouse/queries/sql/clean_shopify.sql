SELECT
    *,
    CASE WHEN regexp_full_match(paid_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(Z|[+-](0\d|1[0-8]):[0-5]\d)')
        THEN try_cast(paid_at AS TIMESTAMPTZ) END AT TIME ZONE 'UTC' AS order_date_utc,
    (SELECT min(product_id) FROM product_master WHERE shopify_sku = nullif(lineitem_sku, '')) AS product_id,
    coalesce(nullif(email, ''), 'unknown') AS customer_email
FROM shopify_orders
WHERE financial_status <> 'voided'
