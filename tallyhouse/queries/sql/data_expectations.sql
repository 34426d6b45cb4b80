WITH results (rule_name, checked_rows, violations) AS (
    SELECT 'undated', count(*), count(*) FILTER (order_date_utc IS NULL) FROM fact_orders
    UNION ALL
    SELECT 'out_of_period', count(*), count(*) FILTER (year(order_date_utc) NOT IN (2024, 2025)) FROM fact_orders
    UNION ALL
    SELECT 'unmapped_product', count(*), count(*) FILTER (product_id IS NULL) FROM fact_orders
    UNION ALL
    SELECT 'bad_quantity', count(*), count(*) FILTER (coalesce(quantity, 0) < 1) FROM fact_orders
    UNION ALL
    SELECT 'total_mismatch', count(*), count(*) FILTER (
        platform = 'Shopify' AND total <> gross_sales - discount_amount + shipping + tax
    ) FROM fact_orders
    UNION ALL
    SELECT 'missed_refund', count(*), count(*) FILTER (
        platform = 'TikTok'
        AND order_id IN (SELECT related_order_id FROM tiktok_adjustments WHERE adjustment_type = 'Refund')
    ) FROM fact_orders
    UNION ALL
    SELECT 'full_margin', count(*), count(*) FILTER (gross_revenue > 0 AND gross_revenue = net_revenue)
    FROM fact_financials
    UNION ALL
    SELECT 'unconverted_currency', count(*), count(*) FILTER (coalesce(currency, '') NOT IN ('USD', 'CAD'))
    FROM tiktok_orders
    UNION ALL
    SELECT 'orphan_settlement', count(*), count(order_id) FILTER (
        order_id NOT IN (SELECT amazon_order_id FROM amazon_orders)
    ) FROM amazon_settlement
    UNION ALL
    SELECT 'orphan_adjustment', count(*), count(*) FILTER (
        related_order_id IS NULL OR related_order_id NOT IN (SELECT order_id FROM tiktok_orders)
    ) FROM tiktok_adjustments
)
SELECT *, violations = 0 AS passed FROM results
