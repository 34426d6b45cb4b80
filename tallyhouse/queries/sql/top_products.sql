WITH names AS (SELECT product_name, sum(gmv)::DECIMAL(18, 2) AS total_gmv FROM product_performance GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY total_gmv DESC NULLS LAST, product_name NULLS LAST))::INTEGER AS position, *
FROM names
QUALIFY position <= 5
