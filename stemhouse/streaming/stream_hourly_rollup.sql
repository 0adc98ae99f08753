SELECT date_trunc('hour', system_ts) AS system_hour, work_date, movement_type_id, movement_kind,
       postharvest_id, block_id, farm_id, variety_id, grade_id, cut_type, brand,
       count(*) AS row_count, sum(stems)::BIGINT AS stems
FROM movements
WHERE movement_type_id IN ('EP', 'RI', 'AP') AND arrived_ts <= system_ts + INTERVAL 25 HOURS
GROUP BY ALL
