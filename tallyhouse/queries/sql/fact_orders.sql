SELECT
    order_name AS order_id, 'Shopify' AS platform, order_date_utc, product_id, lineitem_name AS product_name,
    lineitem_quantity AS quantity, lineitem_price::DOUBLE AS unit_price, subtotal AS gross_sales, discount_amount,
    shipping, taxes AS tax, total, financial_status AS order_status, customer_email, billing_province AS state,
    'USD' AS currency
FROM clean_shopify
UNION ALL
SELECT
    amazon_order_id, 'Amazon', order_date_utc, product_id, product_name, quantity, item_price / nullif(quantity, 0),
    item_price, 0, shipping_price, item_tax, (item_price + shipping_price + item_tax)::DECIMAL(18, 2), order_status,
    'unknown', ship_state, 'USD'
FROM clean_amazon
UNION ALL
SELECT
    order_id, 'TikTok', order_date_utc, product_id, product_name, quantity, gross_sales / nullif(quantity, 0),
    gross_sales, seller_discount, 0, 0, settlement_amount, 'completed', 'unknown', 'unknown', 'USD'
FROM clean_tiktok
