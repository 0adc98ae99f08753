WITH runs (run_ts, start_date) AS (
    VALUES (TIMESTAMP '2021-01-28 14:05:00', DATE '2020-01-01'),
           (TIMESTAMP '2021-02-04 14:05:00', DATE '2021-02-04')
), windows AS (
    SELECT run_ts, min(week_start) AS first_day, max(week_end) AS last_day
    FROM runs
    JOIN week_calendar ON calendar_type = 'ISO' AND calendar_date IN (start_date, run_ts::DATE + 56)
    GROUP BY run_ts
), batches AS (
    FROM daily_estimates JOIN windows ON production_date BETWEEN first_day AND last_day
), writing_runs AS (
    SELECT DISTINCT run_ts, first_day FROM batches
)
SELECT strftime(production_date, '%Y%m%d')::INTEGER AS date_key, projection AS stems, grade_id,
       variety_id, domestic_pct::DOUBLE AS domestic_pct, f.company_id,
       (SELECT max(geo_id) FROM geography g WHERE g.farm_id IS NOT DISTINCT FROM b.farm_id) AS geo_id,
       run_ts
FROM batches b
LEFT JOIN (
    FROM farms WHERE company_id IN (SELECT entry_id FROM code_lists WHERE list_name = 'company')
) f USING (farm_id)
WHERE NOT EXISTS (FROM writing_runs w WHERE w.run_ts > b.run_ts AND w.first_day <= b.production_date)
