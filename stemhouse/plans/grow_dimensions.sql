WITH batched AS (
    SELECT brand, cut_type, if(arrived_ts < TIMESTAMP '2020-09-01 00:00:00', 1, 2) AS batch_no
    FROM movements
    WHERE movement_type_id IN ('EP', 'RI', 'AP')
), used AS (
    SELECT 'brand' AS list_name, brand AS entry_text, min(batch_no) AS batch_no FROM batched GROUP BY ALL
    UNION ALL
    SELECT 'cut_type', cut_type, min(batch_no) FROM batched GROUP BY ALL
)
SELECT list_name, entry_id, entry_text, 0 AS batch_no
FROM code_lists
WHERE list_name IN ('brand', 'cut_type')
UNION ALL
SELECT list_name,
       (SELECT coalesce(max(entry_id), 0) FROM code_lists c WHERE c.list_name = u.list_name)
       + row_number() OVER (PARTITION BY list_name ORDER BY batch_no, entry_text NULLS LAST),
       entry_text, batch_no
FROM used u
WHERE NOT EXISTS (
    FROM code_lists c WHERE c.list_name = u.list_name AND c.entry_text IS NOT DISTINCT FROM u.entry_text
)
