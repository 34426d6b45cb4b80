SELECT
    CASE WHEN regexp_full_match(adjustment_date, '\d\d/\d\d/\d{4}')
        THEN try_strptime(adjustment_date, '%m/%d/%Y')::DATE END AS adjustment_day,
    CASE adjustment_type WHEN 'Refund' THEN 'refund' WHEN 'Correction' THEN 'correction' ELSE 'other' END AS kind,
    count(*) AS adjustments,
    coalesce(sum(dollars), 0)::DECIMAL(18, 2) AS amount_usd
FROM distinct_adjustments
GROUP BY ALL
