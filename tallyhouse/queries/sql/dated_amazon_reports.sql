SELECT
    *,
    CASE WHEN regexp_full_match(
        purchase_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(Z|[+-](0\d|1[0-8]):[0-5]\d)'
    ) THEN try_cast(purchase_date AS TIMESTAMPTZ) END AT TIME ZONE 'UTC' AS order_date_utc
FROM amazon_orders
