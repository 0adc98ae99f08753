WITH days AS (
    SELECT production_date AS day, variety_id, grade_id, 0 AS produced, estimate FROM daily_estimates
    UNION ALL
    SELECT work_date, variety_id, grade_id, stems, 0
    FROM movements
    WHERE movement_type_id IN ('EP', 'RI', 'AP')
), grades AS (
    SELECT variety_id, grade_id, coalesce(sum(produced), 0)::BIGINT AS produced_stems,
           coalesce(sum(estimate), 0)::BIGINT AS estimated_stems
    FROM days
    WHERE day < DATE '2021-02-04' AND variety_id IS NOT NULL
    GROUP BY ALL
), wholes AS (
    SELECT variety_id, sum(produced_stems) AS produced, sum(estimated_stems) AS estimated
    FROM grades
    GROUP BY ALL
)
SELECT grades.*,
       if(produced > 0, produced_stems / produced, NULL) AS produced_share,
       if(estimated > 0, estimated_stems / estimated, NULL) AS estimated_share
FROM grades
JOIN wholes USING (variety_id)
