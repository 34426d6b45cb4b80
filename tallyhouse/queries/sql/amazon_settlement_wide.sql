SELECT
    settlement_id, order_id, sku,
    coalesce(sum(amount) FILTER (amount_description = 'Principal'), 0)::DECIMAL(18, 2) AS item_revenue,
    coalesce(sum(amount) FILTER (amount_description = 'Tax'), 0)::DECIMAL(18, 2) AS item_tax,
    coalesce(sum(amount) FILTER (amount_description = 'Shipping'), 0)::DECIMAL(18, 2) AS shipping_revenue,
    coalesce(sum(amount) FILTER (amount_description = 'Commission'), 0)::DECIMAL(18, 2) AS referral_fee,
    coalesce(sum(amount) FILTER (amount_description = 'FBAPerUnitFulfillmentFee'), 0)::DECIMAL(18, 2) AS fba_fee,
    (coalesce(sum(amount), 0) - item_revenue - item_tax - shipping_revenue - referral_fee - fba_fee)::DECIMAL(18, 2)
        AS other_amount,
    (item_revenue + shipping_revenue + referral_fee + fba_fee)::DECIMAL(18, 2) AS net_revenue
FROM amazon_settlement
GROUP BY settlement_id, order_id, sku
