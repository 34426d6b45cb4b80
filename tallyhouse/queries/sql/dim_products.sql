SELECT product_id, product_name, category, shopify_sku, amazon_sku, tiktok_sku, base_price_usd, weight_oz
FROM product_master
