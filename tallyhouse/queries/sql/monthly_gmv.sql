SELECT order_month, platform, sum(gmv)::DECIMAL(18, 2) AS monthly_gmv FROM daily_sales_summary GROUP BY ALL
