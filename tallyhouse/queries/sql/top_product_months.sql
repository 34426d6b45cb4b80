SELECT (row_number() OVER (ORDER BY gmv DESC NULLS LAST, product_id, platform, order_month NULLS LAST))::INTEGER
    AS position, *
FROM product_performance
QUALIFY position <= 15
