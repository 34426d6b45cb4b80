WITH dropped AS (
    SELECT amazon_order_id, sku, order_status, order_date_utc, item_price FROM dated_amazon_reports
    EXCEPT ALL
    SELECT amazon_order_id, sku, order_status, order_date_utc, item_price FROM clean_amazon
)
SELECT strftime(kept.order_date_utc, '%Y-%m') AS order_month,
    CASE
        WHEN dropped.sku IS DISTINCT FROM kept.sku THEN 'other_item'
        WHEN dropped.order_status IS DISTINCT FROM kept.order_status THEN 'other_status'
        WHEN dropped.order_date_utc IS DISTINCT FROM kept.order_date_utc THEN 'other_date'
        ELSE 'resent'
    END AS reason,
    count(*) AS dropped_rows,
    coalesce(sum(dropped.item_price), 0)::DECIMAL(18, 2) AS dropped_sales
FROM dropped JOIN clean_amazon AS kept USING (amazon_order_id)
GROUP BY ALL
