SELECT farm_id, count(*) AS variety_count, string_agg(variety_id, ',' ORDER BY variety_id) AS variety_ids
FROM (
    SELECT DISTINCT farm_id, variety_id
    FROM movements
    JOIN varieties USING (variety_id)
    WHERE movement_type_id IN ('EP', 'RI', 'AP')
)
GROUP BY farm_id
