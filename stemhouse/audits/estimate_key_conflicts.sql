SELECT production_date, farm_id, variety_id, grade_id, count(*) AS row_count,
       count(DISTINCT row(estimate, estimate_1, estimate_2, projection, domestic_pct)) AS versions,
       min(estimate) AS min_estimate, max(estimate) AS max_estimate,
       sum(estimate)::BIGINT AS loaded_estimate
FROM daily_estimates
GROUP BY ALL
HAVING count(*) > 1
