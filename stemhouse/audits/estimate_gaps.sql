WITH days AS (
    SELECT DISTINCT farm_id, variety_id, production_date AS day FROM daily_estimates
)
SELECT farm_id, variety_id, seen.day + 1 AS first_missing, min(later.day) - 1 AS last_missing,
       (min(later.day) - seen.day - 1)::INTEGER AS missing_days,
       missing_days >= 28 AS maybe_season_break
FROM days seen
JOIN days later USING (farm_id, variety_id)
WHERE later.day > seen.day
GROUP BY farm_id, variety_id, seen.day
HAVING missing_days > 0
