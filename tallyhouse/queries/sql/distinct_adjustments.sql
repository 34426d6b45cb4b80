SELECT DISTINCT
    * EXCLUDE (loaded_at),
    round(adjustment_amount * CASE WHEN currency = 'CAD' THEN 0.74 ELSE 1 END, 2)::DECIMAL(18, 2) AS dollars
FROM tiktok_adjustments
