WITH coded AS (
    SELECT
        *,
        coalesce(
            nullif(translate(trim(discount_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ''),
            'none'
        ) AS code
    FROM clean_shopify
), won AS (
    SELECT first(code ORDER BY order_date_utc, code) AS code, count(DISTINCT order_name) AS orders_placed
    FROM coded
    WHERE customer_email <> 'unknown' AND order_date_utc IS NOT NULL
    GROUP BY customer_email
)
SELECT
    code,
    count(DISTINCT order_name) AS unique_orders,
    coalesce(sum(subtotal), 0)::DECIMAL(18, 2) AS gmv,
    coalesce(sum(discount_amount), 0)::DECIMAL(18, 2) AS discounts,
    (SELECT count(*) FROM won WHERE won.code = coded.code) AS new_customers,
    (SELECT count(*) FROM won WHERE won.code = coded.code AND orders_placed > 1) AS returning_customers
FROM coded
GROUP BY code
