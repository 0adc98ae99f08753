WITH iso AS (
    FROM week_calendar WHERE calendar_type = 'ISO'
), this_week AS (
    FROM iso WHERE calendar_date = DATE '2021-02-04'
), horizon AS (
    FROM iso WHERE calendar_date IN (DATE '2020-01-01', DATE '2021-04-01')
), totals (target, total) AS (
    SELECT 'dim_product', count(DISTINCT variety_id) FROM varieties
    UNION ALL
    SELECT 'fact_production', sum(stems)
    FROM movements
    WHERE movement_type_id IN ('EP', 'RI', 'AP') AND arrived_ts <= TIMESTAMP '2021-02-04 14:05:00'
      AND system_ts BETWEEN TIMESTAMP '2021-02-04 13:00:00' AND TIMESTAMP '2021-02-04 14:05:00'
    UNION ALL
    SELECT 'fact_estimate', sum(estimate)
    FROM daily_estimates
    WHERE production_date >= (SELECT min(week_start) FROM this_week)
      AND production_date <= (SELECT max(week_end) FROM this_week)
    UNION ALL
    SELECT 'fact_projection', sum(projection)
    FROM daily_estimates
    WHERE production_date >= (SELECT min(week_start) FROM horizon)
      AND production_date <= (SELECT max(week_end) FROM horizon)
    UNION ALL
    SELECT 'fact_budget', sum(stems) FROM budget_results WHERE iso_year = 2021
    UNION ALL
    SELECT 'budget_staging', sum(stems) FROM budget_staging
)
SELECT target, coalesce(total, 0)::BIGINT AS control_total FROM totals
