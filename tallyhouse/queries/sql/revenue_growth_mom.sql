WITH months AS (SELECT *, (period || '-01')::DATE AS first_day FROM gmv_rollup WHERE grain = 'month')
SELECT
    this.period AS order_month, this.platform, this.gmv, previous.gmv AS previous_gmv,
    round(100 * (this.gmv - previous.gmv) / nullif(previous.gmv, 0) * (1 + 1e-14), 2) AS growth_pct
FROM months AS this
LEFT JOIN months AS previous
    ON previous.platform = this.platform AND previous.first_day = this.first_day - INTERVAL 1 MONTH
