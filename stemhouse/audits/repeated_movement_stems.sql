SELECT work_date, farm_id, count(DISTINCT movement_id) AS repeated_movements, count(*) AS extra_rows,
       coalesce(sum(stems), 0)::BIGINT AS overcounted_stems
FROM (FROM movements QUALIFY row_number() OVER (PARTITION BY movement_id) > 1)
WHERE movement_type_id IN ('EP', 'RI', 'AP')
GROUP BY ALL
