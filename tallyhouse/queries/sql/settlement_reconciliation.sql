WITH settled AS (
    SELECT order_id, count(DISTINCT settlement_id) AS batches,
        sum(amount) FILTER (amount_description = 'Principal') AS paid
    FROM amazon_settlement
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT
    coalesce(amazon_order_id, settled.order_id) AS order_id,
    order_status,
    item_price AS ordered_amount,
    coalesce(settled.batches, 0) AS batches,
    coalesce(paid, 0)::DECIMAL(18, 2) AS settled_amount,
    (settled_amount - coalesce(item_price, 0))::DECIMAL(18, 2) AS difference,
    CASE
        WHEN amazon_order_id IS NULL THEN 'orphan'
        WHEN settled.order_id IS NULL AND order_status = 'Shipped' THEN 'unsettled'
        WHEN settled.order_id IS NULL THEN 'not_due'
        WHEN order_status IS DISTINCT FROM 'Shipped' THEN 'unexpected'
        WHEN difference = 0 THEN 'matched'
        ELSE 'amount_differs'
    END AS outcome
FROM clean_amazon
FULL JOIN settled ON settled.order_id = amazon_order_id
