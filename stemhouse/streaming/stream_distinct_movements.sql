SELECT work_date, farm_id, movement_type_id, count(*) AS movement_count, sum(stems)::BIGINT AS stems
FROM (SELECT DISTINCT * FROM movements)
GROUP BY ALL
