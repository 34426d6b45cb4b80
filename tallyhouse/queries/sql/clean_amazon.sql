SELECT *, (SELECT min(product_id) FROM product_master WHERE amazon_sku = nullif(sku, '')) AS product_id
FROM dated_amazon_reports AS report
QUALIFY row_number() OVER (PARTITION BY amazon_order_id ORDER BY order_date_utc NULLS LAST, loaded_at DESC, report) = 1
