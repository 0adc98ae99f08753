WITH days AS (
    SELECT production_date AS day, variety_id, projection AS projected, 0 AS produced FROM daily_estimates
    UNION ALL
    SELECT work_date, variety_id, 0, stems FROM movements WHERE movement_type_id IN ('EP', 'RI', 'AP')
), weeks AS (
    SELECT variety_id, date_trunc('week', day)::DATE AS week_start,
           coalesce(sum(projected), 0)::BIGINT AS projected_stems,
           coalesce(sum(produced), 0)::BIGINT AS produced_stems
    FROM days
    WHERE day < DATE '2021-02-01'
    GROUP BY ALL
)
SELECT variety_id, week_start, variety, projected_stems, produced_stems,
       produced_stems - projected_stems AS gap,
       (sum(gap) OVER (PARTITION BY variety_id ORDER BY week_start))::BIGINT AS running_gap,
       if(projected_stems > 0, produced_stems / projected_stems, NULL) AS attainment
FROM weeks
LEFT JOIN varieties USING (variety_id)
