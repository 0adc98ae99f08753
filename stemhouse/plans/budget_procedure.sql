WITH days AS (
    SELECT production_date AS day, farm_id, variety_id, projection AS projected, 0 AS produced
    FROM daily_estimates
    UNION ALL
    SELECT work_date, farm_id, variety_id, 0, if(work_date < DATE '2021-02-01', stems, 0)
    FROM movements
    WHERE movement_type_id IN ('EP', 'RI', 'AP')
), weeks AS (
    SELECT date_trunc('week', day)::DATE + 3 AS thursday, farm_name AS farm, product,
           coalesce(sum(projected), 0)::BIGINT AS projected_stems,
           coalesce(sum(produced), 0)::BIGINT AS produced_stems
    FROM days
    LEFT JOIN farms USING (farm_id)
    LEFT JOIN varieties USING (variety_id)
    LEFT JOIN products USING (product_id)
    WHERE isoyear(day) BETWEEN 2018 AND 2026
    GROUP BY ALL
)
SELECT year(thursday)::INTEGER AS iso_year, week(thursday)::INTEGER AS iso_week,
       month(thursday)::INTEGER AS month_id, farm, product, thursday AS projected_date,
       thursday < DATE '2021-02-01' AS is_closed, projected_stems, produced_stems,
       if(is_closed, produced_stems, projected_stems) AS stems,
       if(is_closed, produced_stems - projected_stems, NULL) AS gap,
       if(is_closed AND projected_stems > 0, produced_stems / projected_stems, NULL) AS attainment
FROM weeks
