WITH totals AS (
    SELECT company_id, date_trunc('month', work_date)::DATE AS month_start, variety_id,
           coalesce(sum(stems), 0)::BIGINT AS stems
    FROM movements
    LEFT JOIN (
        FROM farms WHERE company_id IN (SELECT entry_id FROM code_lists WHERE list_name = 'company')
    ) USING (farm_id)
    WHERE movement_type_id IN ('EP', 'RI', 'AP') AND work_date IS NOT NULL AND variety_id IS NOT NULL
    GROUP BY ALL
)
SELECT company_id, month_start,
       (row_number() OVER (company_month ORDER BY stems DESC, variety_id))::INTEGER AS place,
       variety_id, variety, stems,
       if(sum(stems) OVER company_month > 0, stems / sum(stems) OVER company_month, NULL) AS share
FROM totals
LEFT JOIN varieties USING (variety_id)
WINDOW company_month AS (PARTITION BY company_id, month_start)
QUALIFY place <= 10
