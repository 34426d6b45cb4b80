SELECT * REPLACE (
    coalesce(order_count, 0) AS order_count,
    coalesce(unmapped_lines, 0) AS unmapped_lines,
    coalesce(financial_rows, 0) AS financial_rows
)
FROM platform_order_summary
FULL JOIN platform_financial_summary USING (platform)
