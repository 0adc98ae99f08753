WITH lines AS (
    SELECT farm, iso_year, iso_week, stems AS budgeted, 0 AS produced FROM budget_results
    UNION ALL
    SELECT farm_name, isoyear(work_date)::INTEGER, week(work_date)::INTEGER, 0, stems
    FROM movements
    JOIN farms USING (farm_id)
    WHERE movement_type_id IN ('EP', 'RI', 'AP')
), weeks AS (
    SELECT farm, iso_year, iso_week, coalesce(sum(budgeted), 0)::BIGINT AS budget_stems,
           coalesce(sum(produced), 0)::BIGINT AS produced_stems
    FROM lines
    WHERE farm IS NOT NULL AND iso_year IS NOT NULL AND iso_week IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(budget_stems) OVER so_far)::BIGINT AS budget_to_date,
       (sum(produced_stems) OVER so_far)::BIGINT AS produced_to_date,
       if(budget_to_date > 0, produced_to_date / budget_to_date, NULL) AS attainment
FROM weeks
WINDOW so_far AS (PARTITION BY farm, iso_year ORDER BY iso_week)
