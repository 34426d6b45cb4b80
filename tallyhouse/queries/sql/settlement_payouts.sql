SELECT settlement_id,
    count(*) FILTER (item_revenue > 0) AS sold_items,
    count(*) FILTER (item_revenue < 0) AS reversed_items,
    sum(item_revenue)::DECIMAL(18, 2) AS item_revenue,
    sum(item_tax)::DECIMAL(18, 2) AS item_tax,
    sum(shipping_revenue)::DECIMAL(18, 2) AS shipping_revenue,
    sum(referral_fee)::DECIMAL(18, 2) AS referral_fee,
    sum(fba_fee)::DECIMAL(18, 2) AS fba_fee,
    sum(other_amount)::DECIMAL(18, 2) AS other_amount,
    paid::DECIMAL(18, 2) AS payout
FROM amazon_settlement_wide
JOIN (SELECT settlement_id, coalesce(sum(amount), 0) AS paid FROM amazon_settlement GROUP BY ALL) USING (settlement_id)
GROUP BY settlement_id, paid
