WITH estimated AS (
    SELECT production_date AS day, farm_id, variety_id,
           sum(estimate) AS e0, sum(estimate_1) AS e1, sum(estimate_2) AS e2
    FROM daily_estimates
    GROUP BY ALL
), produced AS (
    SELECT work_date AS day, farm_id, variety_id, sum(stems) AS actual
    FROM movements
    WHERE movement_type_id IN ('EP', 'RI', 'AP')
    GROUP BY ALL
), weeks AS (
    SELECT farm_id, date_trunc('week', day)::DATE AS week_start, count(*) AS cells,
           coalesce(sum(actual), 0)::BIGINT AS actual_stems,
           sum(abs(coalesce(e0, 0) - coalesce(actual, 0)))::BIGINT AS abs_error,
           sum(abs(coalesce(e1, 0) - coalesce(actual, 0)))::BIGINT AS abs_error_1,
           sum(abs(coalesce(e2, 0) - coalesce(actual, 0)))::BIGINT AS abs_error_2
    FROM estimated
    FULL JOIN produced USING (day, farm_id, variety_id)
    WHERE day < DATE '2021-02-04' AND farm_id IS NOT NULL AND variety_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       CASE WHEN abs_error <= least(abs_error_1, abs_error_2) THEN 'estimate'
            WHEN abs_error_1 <= abs_error_2 THEN 'estimate_1'
            ELSE 'estimate_2' END AS best_estimate,
       if(actual_stems > 0, abs_error / actual_stems, NULL) AS error_ratio
FROM weeks
