WITH RECURSIVE holdings AS (
    SELECT DISTINCT farm_id, block_id FROM geography WHERE farm_id IS NOT NULL
), labels (farm_id, group_id) USING KEY (farm_id) AS (
    SELECT DISTINCT farm_id, farm_id FROM holdings
    UNION ALL
    SELECT h.farm_id, min(offers.group_id)
    FROM (
        SELECT block_id, min(group_id) AS group_id FROM labels JOIN holdings USING (farm_id) GROUP BY ALL
    ) offers
    JOIN holdings h USING (block_id)
    JOIN recurring.labels held ON held.farm_id = h.farm_id AND offers.group_id < held.group_id
    GROUP BY h.farm_id
), sizes AS (
    SELECT group_id, count(DISTINCT farm_id) AS group_farms, count(DISTINCT block_id) AS group_blocks
    FROM labels
    JOIN holdings USING (farm_id)
    GROUP BY group_id
), produced AS (
    SELECT group_id, sum(stems) AS stems
    FROM labels
    JOIN movements USING (farm_id)
    WHERE movement_type_id IN ('EP', 'RI', 'AP')
    GROUP BY group_id
)
SELECT farm_id, group_id, group_farms, group_blocks, coalesce(stems, 0)::BIGINT AS group_stems
FROM labels
JOIN sizes USING (group_id)
LEFT JOIN produced USING (group_id)
