WITH weeks AS (
    SELECT
        platform, date_trunc('week', order_date_utc)::DATE AS week_start,
        sum(gross_sales)::DECIMAL(18, 2) AS gmv, count(DISTINCT order_id) AS unique_orders
    FROM fact_orders
    WHERE order_date_utc IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    prior_week.gmv AS prior_week_gmv, prior_week.unique_orders AS prior_week_orders,
    last_year.gmv AS last_year_gmv, last_year.unique_orders AS last_year_orders,
    round(100 * (this.gmv - prior_week.gmv) / nullif(prior_week.gmv, 0) * (1 + 1e-14), 2) AS gmv_wow_pct,
    round(100 * (this.gmv - last_year.gmv) / nullif(last_year.gmv, 0) * (1 + 1e-14), 2) AS gmv_yoy_pct
FROM weeks AS this
LEFT JOIN weeks AS prior_week ON prior_week.platform = this.platform AND prior_week.week_start = this.week_start - 7
LEFT JOIN weeks AS last_year ON last_year.platform = this.platform AND last_year.week_start = this.week_start - 364
