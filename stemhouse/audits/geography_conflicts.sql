WITH latest AS (
    SELECT block_id, geo_id AS block_geo_id, farm_id AS booked_farm_id
    FROM geography
    QUALIFY geo_id = max(geo_id) OVER (PARTITION BY block_id)
), own AS (
    SELECT farm_id, max(geo_id) AS farm_geo_id FROM geography GROUP BY farm_id
)
SELECT block_id, farm_id, block_geo_id, booked_farm_id, farm_geo_id, count(*) AS row_count,
       coalesce(sum(stems), 0)::BIGINT AS stems, min(work_date) AS first_date, max(work_date) AS last_date
FROM movements
JOIN latest USING (block_id)
LEFT JOIN own USING (farm_id)
WHERE movement_type_id IN ('EP', 'RI', 'AP') AND farm_id IS NOT NULL
  AND booked_farm_id IS DISTINCT FROM farm_id
GROUP BY ALL
