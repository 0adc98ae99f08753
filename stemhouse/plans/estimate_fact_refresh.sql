WITH bounds AS (
    SELECT min(week_start) AS first_day, max(week_end) AS last_day
    FROM week_calendar
    WHERE calendar_type = 'ISO' AND calendar_date IN (DATE '2021-01-31', DATE '2021-02-01')
), batch AS (
    FROM daily_estimates
    WHERE production_date BETWEEN (SELECT first_day FROM bounds) AND (SELECT last_day FROM bounds)
), loaded AS (
    SELECT *, TIMESTAMP '2021-01-31 23:59:30' AS run_ts FROM batch
    UNION ALL
    SELECT *, TIMESTAMP '2021-01-04 06:00:00'
    FROM daily_estimates
    WHERE production_date IS NOT NULL
      AND (production_date < (SELECT first_day FROM bounds) OR NOT EXISTS (FROM batch))
)
SELECT 1 AS status, estimate, estimate_1, estimate_2,
       strftime(production_date, '%Y%m%d')::INTEGER AS date_key, grade_id, variety_id,
       0::DOUBLE AS grade_pct, domestic_pct::DOUBLE AS domestic_pct, f.company_id,
       (SELECT max(geo_id) FROM geography g WHERE g.farm_id IS NOT DISTINCT FROM l.farm_id) AS geo_id,
       run_ts
FROM loaded l
LEFT JOIN (
    FROM farms WHERE company_id IN (SELECT entry_id FROM code_lists WHERE list_name = 'company')
) f USING (farm_id)
