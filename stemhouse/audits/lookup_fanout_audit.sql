WITH wanted AS (
    SELECT variety_id,
           unnest(['color', 'color_group', 'product_code', 'product_group', 'product_type']) AS list_name,
           unnest([color_id, color_group_id, p.product_id, p.master_id, product_type_id]) AS entry_id
    FROM varieties v
    LEFT JOIN products p ON p.product_id = v.product_id
    LEFT JOIN product_masters m ON m.master_id = p.master_id
), repeats AS (
    SELECT variety_id, list_name, count(*) AS entries
    FROM wanted
    JOIN code_lists USING (list_name, entry_id)
    GROUP BY ALL
    HAVING count(*) > 1
), multiplied AS (
    SELECT variety_id, product(entries)::BIGINT AS dimension_rows,
           string_agg(list_name, ',' ORDER BY list_name) AS repeated_lists
    FROM repeats
    GROUP BY variety_id
), produced AS (
    SELECT variety_id, sum(stems) AS total
    FROM movements
    WHERE movement_type_id IN ('EP', 'RI', 'AP')
    GROUP BY variety_id
)
SELECT multiplied.*, coalesce(total, 0)::BIGINT AS stems, stems * (dimension_rows - 1) AS overcounted_stems
FROM multiplied
LEFT JOIN produced USING (variety_id)
