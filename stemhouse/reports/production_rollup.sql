WITH booked AS (
    SELECT company_id, master_id, date_trunc('month', work_date)::DATE AS month_start, variety_id, stems
    FROM movements
    LEFT JOIN varieties USING (variety_id)
    LEFT JOIN products USING (product_id)
    LEFT JOIN (
        FROM farms WHERE company_id IN (SELECT entry_id FROM code_lists WHERE list_name = 'company')
    ) USING (farm_id)
    WHERE movement_type_id IN ('EP', 'RI', 'AP')
)
SELECT (3 - grouping(company_id) - grouping(master_id) - grouping(month_start))::INTEGER AS depth,
       company_id, master_id, month_start, count(*) AS row_count,
       coalesce(sum(stems), 0)::BIGINT AS stems, count(DISTINCT variety_id) AS variety_count
FROM booked
GROUP BY ROLLUP (company_id, master_id, month_start)
HAVING count(*) > 0
