WITH days AS (
    SELECT production_date AS day, farm_id, variety_id,
           if(production_date >= DATE '2021-02-01', projection, 0) AS stems
    FROM daily_estimates
    UNION ALL
    SELECT work_date, farm_id, variety_id, if(work_date < DATE '2021-02-01', stems, 0)
    FROM movements
    WHERE movement_type_id IN ('EP', 'RI', 'AP')
), weeks AS (
    SELECT date_trunc('week', day)::DATE + 3 AS thursday, farm_name AS farm, product,
           coalesce(sum(stems), 0)::BIGINT AS stems
    FROM days
    LEFT JOIN farms USING (farm_id)
    LEFT JOIN varieties USING (variety_id)
    LEFT JOIN products USING (product_id)
    WHERE isoyear(day) = 2021
    GROUP BY ALL
)
SELECT 2021 AS iso_year, week(thursday)::INTEGER AS iso_week, month(thursday)::INTEGER AS month_id,
       farm, product, stems, NULL::DECIMAL(18, 2) AS amount, NULL::VARCHAR AS remark,
       thursday::TIMESTAMP AS projected_date, 'Sistema' AS origin,
       TIMESTAMP '2021-02-04 14:05:00' AS run_ts
FROM weeks
UNION ALL
FROM budget_staging WHERE iso_year IS DISTINCT FROM 2021 OR NOT EXISTS (FROM weeks)
