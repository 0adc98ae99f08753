WITH days AS (
    SELECT day::DATE AS calendar_date, date_trunc('week', day)::DATE AS monday
    FROM range(DATE '2011-01-01', DATE '2032-01-01', INTERVAL 1 DAY) t (day)
), correct AS (
    SELECT calendar_date, monday AS week_start, monday + 3 AS week_mid, monday + 6 AS week_end,
           isoyear(calendar_date)::INTEGER AS iso_year, month(monday + 3)::INTEGER AS month_id,
           week(calendar_date)::INTEGER AS iso_week
    FROM days
), supplied AS (
    SELECT * EXCLUDE (calendar_type) FROM week_calendar WHERE calendar_type = 'ISO'
)
SELECT calendar_date,
       if(calendar_date IN (SELECT calendar_date FROM supplied), 'different', 'missing') AS problem,
       * EXCLUDE (calendar_date)
FROM (FROM correct EXCEPT FROM supplied)
