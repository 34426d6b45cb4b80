WITH sold AS (
    SELECT platform, product_id, (order_month || '-01')::DATE AS first_day, units_sold, gmv
    FROM product_performance
    WHERE order_month IS NOT NULL
), carried AS (
    SELECT * REPLACE ((first_day + INTERVAL 1 MONTH)::DATE AS first_day) FROM sold
), products AS (
    SELECT platform, first_day,
        coalesce(sold.gmv, 0) AS gmv_now, coalesce(sold.units_sold, 0) AS units_now,
        coalesce(carried.gmv, 0) AS gmv_before, coalesce(carried.units_sold, 0) AS units_before,
        units_now > 0 AND units_before > 0 AS continuing,
        round(gmv_before * units_now / nullif(units_before, 0) * (1 + 1e-14), 2)::DECIMAL(18, 2) AS at_old_price
    FROM sold FULL JOIN carried USING (platform, product_id, first_day)
)
SELECT platform, strftime(first_day, '%Y-%m') AS order_month,
    sum(gmv_before)::DECIMAL(18, 2) AS previous_gmv,
    coalesce(round(
        sum(gmv_before) FILTER (continuing) * sum(units_now - units_before) FILTER (continuing)
        / sum(units_before) FILTER (continuing) * (1 + 1e-14), 2
    ), 0)::DECIMAL(18, 2) AS volume_effect,
    (coalesce(sum(at_old_price - gmv_before) FILTER (continuing), 0) - volume_effect)::DECIMAL(18, 2) AS mix_effect,
    coalesce(sum(gmv_now - at_old_price) FILTER (continuing), 0)::DECIMAL(18, 2) AS price_effect,
    coalesce(sum(gmv_now - gmv_before) FILTER (units_now > 0 AND NOT continuing), 0)::DECIMAL(18, 2) AS new_products,
    coalesce(sum(gmv_now - gmv_before) FILTER (units_now <= 0), 0)::DECIMAL(18, 2) AS lost_products,
    sum(gmv_now)::DECIMAL(18, 2) AS gmv,
    first_day < (SELECT max(first_day) FROM sold) AS is_complete
FROM products
SEMI JOIN sold USING (platform, first_day)
SEMI JOIN carried USING (platform, first_day)
GROUP BY platform, first_day
