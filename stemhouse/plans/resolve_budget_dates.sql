WITH weeks AS (
    SELECT iso_year, iso_week, week_mid, month_id AS week_month
    FROM week_calendar
    WHERE calendar_type = 'ISO' AND calendar_date = week_mid AND iso_year BETWEEN 2011 AND 2031
    QUALIFY row_number() OVER (PARTITION BY iso_year, iso_week ORDER BY calendar_date) = 1
)
SELECT s.* REPLACE (
    if(s.projected_date = DATE '1990-01-01', week_month, s.month_id) AS month_id,
    if(s.projected_date = DATE '1990-01-01', week_mid, s.projected_date) AS projected_date
)
FROM budget_staging s
LEFT JOIN weeks USING (iso_year, iso_week)
