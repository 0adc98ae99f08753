WITH classed AS (
    SELECT date_trunc('week', work_date)::DATE AS week_start, company_id, coalesce(stems, 0) AS stems,
           CASE WHEN product = 'ROSES SPRAY' THEN 'spray'
                WHEN color_id IN (
                    SELECT entry_id FROM code_lists WHERE list_name = 'color' AND entry_text = 'RED'
                ) THEN 'red'
                ELSE 'other' END AS class
    FROM movements
    LEFT JOIN varieties USING (variety_id)
    LEFT JOIN products USING (product_id)
    LEFT JOIN (
        FROM farms WHERE company_id IN (SELECT entry_id FROM code_lists WHERE list_name = 'company')
    ) USING (farm_id)
    WHERE movement_type_id IN ('EP', 'RI', 'AP')
)
SELECT week_start, company_id,
       sum(if(class = 'spray', stems, 0))::BIGINT AS spray_stems,
       sum(if(class = 'red', stems, 0))::BIGINT AS red_stems,
       sum(if(class = 'other', stems, 0))::BIGINT AS color_stems,
       sum(stems)::BIGINT AS total_stems
FROM classed
GROUP BY ALL
