WITH progress AS (
    SELECT farm_id, work_date, arrived_ts, coalesce(stems, 0) AS step,
           sum(step) OVER (PARTITION BY farm_id, work_date ORDER BY arrived_ts) AS so_far
    FROM movements
    WHERE movement_type_id IN ('EP', 'RI', 'AP') AND farm_id IS NOT NULL AND work_date IS NOT NULL
), goals AS (
    SELECT farm_id, production_date AS work_date, sum(estimate)::BIGINT AS estimated_stems
    FROM daily_estimates
    GROUP BY ALL
)
SELECT farm_id, work_date, sum(step)::BIGINT AS produced_stems, estimated_stems,
       min(arrived_ts) FILTER (so_far >= estimated_stems) AS reached_ts,
       if(estimated_stems > 0, produced_stems / estimated_stems, NULL) AS attainment
FROM progress
LEFT JOIN goals USING (farm_id, work_date)
GROUP BY farm_id, work_date, estimated_stems
