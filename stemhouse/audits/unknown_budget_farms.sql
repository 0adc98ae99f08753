WITH lines AS (
    SELECT 'budget_staging' AS table_name, farm, stems FROM budget_staging
    UNION ALL
    SELECT 'budget_results', farm, stems FROM budget_results
)
SELECT table_name, farm, count(*) AS line_count, coalesce(sum(stems), 0)::BIGINT AS stems, (
    SELECT if(count(DISTINCT farm_name) = 1, min(farm_name), NULL)
    FROM farms
    WHERE nfc_normalize(upper(trim(farm_name, ' '))) = nfc_normalize(upper(trim(farm, ' ')))
) AS suggested_farm
FROM lines
WHERE farm IS NOT NULL AND NOT EXISTS (FROM farms WHERE farm_name = farm)
GROUP BY table_name, farm
