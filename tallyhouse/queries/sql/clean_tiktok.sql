WITH rated AS (SELECT *, CASE WHEN currency = 'CAD' THEN 0.74 ELSE 1 END AS rate FROM tiktok_orders)
SELECT
    order_id, order_date, sku_id, product_name, quantity, 'USD' AS currency,
    round(gross_sales * rate, 2)::DECIMAL(18, 2) AS gross_sales,
    round(seller_discount * rate, 2)::DECIMAL(18, 2) AS seller_discount,
    round(net_sales * rate, 2)::DECIMAL(18, 2) AS net_sales,
    round(transaction_fee * rate, 2)::DECIMAL(18, 2) AS transaction_fee,
    round(referral_fee * rate, 2)::DECIMAL(18, 2) AS referral_fee,
    affiliate_creator,
    round(affiliate_commission * rate, 2)::DECIMAL(18, 2) AS affiliate_commission,
    round(settlement_amount * rate, 2)::DECIMAL(18, 2) AS settlement_amount,
    loaded_at,
    CASE WHEN regexp_full_match(order_date, '\d\d/\d\d/\d{4}')
        THEN try_strptime(order_date, '%m/%d/%Y') END AS order_date_utc,
    rated.currency AS original_currency,
    (SELECT min(product_id) FROM product_master WHERE tiktok_sku = nullif(sku_id, '')) AS product_id
FROM rated
