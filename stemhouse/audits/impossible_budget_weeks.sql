WITH lines AS (
    SELECT 'budget_staging' AS table_name, iso_year, iso_week, stems FROM budget_staging
    UNION ALL
    SELECT 'budget_results', iso_year, iso_week, stems FROM budget_results
), dated AS (
    SELECT iso_year, iso_week
    FROM week_calendar
    WHERE calendar_type = 'ISO' AND calendar_date = week_mid AND iso_year BETWEEN 2011 AND 2031
), cycle AS (
    SELECT isoyear(thursday) - 2000 AS cycle_year, week(thursday) AS cycle_week
    FROM range(DATE '2000-01-06', DATE '2400-01-01', INTERVAL 7 DAYS) t (thursday)
)
SELECT table_name, iso_year, iso_week,
       CASE WHEN iso_year IS NULL OR iso_week IS NULL THEN 'incomplete'
            WHEN cycle_week IS NULL THEN 'no_such_week'
            WHEN iso_year NOT BETWEEN 2011 AND 2031 THEN 'year_not_searched'
            ELSE 'not_in_calendar' END AS problem,
       count(*) AS line_count, coalesce(sum(stems), 0)::BIGINT AS stems
FROM lines
ANTI JOIN dated USING (iso_year, iso_week)
LEFT JOIN cycle ON cycle_year = (iso_year % 400 + 400) % 400 AND cycle_week = iso_week
GROUP BY ALL
