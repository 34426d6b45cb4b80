SELECT
    amazon_order_id, order_date_utc, order_status, sku, quantity, item_price,
    count(*) OVER reports AS versions,
    min(loaded_at) OVER reports AS first_loaded_at,
    max(loaded_at) OVER reports AS last_loaded_at
FROM dated_amazon_reports AS report
WINDOW reports AS (PARTITION BY amazon_order_id)
QUALIFY row_number() OVER (
    PARTITION BY amazon_order_id ORDER BY order_date_utc DESC NULLS LAST, loaded_at DESC, report
) = 1
