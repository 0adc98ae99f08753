SELECT year(production_date)::INTEGER AS calendar_year, isoyear(production_date)::INTEGER AS iso_year,
       week(production_date)::INTEGER AS iso_week,
       strftime(min(production_date), '%Y%m%d')::INTEGER AS first_date_key,
       strftime(max(production_date), '%Y%m%d')::INTEGER AS last_date_key,
       count(*) AS row_count, coalesce(sum(projection), 0)::BIGINT AS stems,
       year(production_date) <> isoyear(production_date) AS years_differ
FROM daily_estimates
WHERE production_date IS NOT NULL
GROUP BY ALL
