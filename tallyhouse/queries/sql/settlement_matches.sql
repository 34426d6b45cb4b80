WITH shipped AS (
    SELECT amazon_order_id, min(loaded_at) AS shipped_seen_at
    FROM amazon_orders WHERE order_status = 'Shipped' GROUP BY ALL
), clock AS (
    SELECT loaded_at FROM amazon_orders UNION ALL SELECT loaded_at FROM amazon_settlement
)
SELECT
    amazon_order_id, shipped_seen_at,
    count(order_id) AS matched_rows,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS principal,
    min(loaded_at) AS first_settled_at,
    CASE
        WHEN matched_rows > 0 THEN 'settled'
        WHEN (SELECT max(loaded_at) FROM clock) > shipped_seen_at + to_hours(28 * 24) THEN 'overdue'
        ELSE 'waiting'
    END AS status
FROM shipped
LEFT JOIN amazon_settlement ON order_id = amazon_order_id AND amount_description = 'Principal'
    AND loaded_at BETWEEN shipped_seen_at - to_hours(70 * 24) AND shipped_seen_at + to_hours(28 * 24)
GROUP BY amazon_order_id, shipped_seen_at
