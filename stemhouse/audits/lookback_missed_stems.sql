WITH classed AS (
    SELECT system_ts::DATE AS system_date, work_date, coalesce(stems, 0) AS stems,
           CASE WHEN arrived_ts <= date_trunc('hour', system_ts) + INTERVAL 65 MINUTES THEN 'timely'
                WHEN arrived_ts <= system_ts::DATE + 1 + INTERVAL 5 MINUTES THEN 'caught up'
                ELSE 'missed' END AS fate
    FROM movements
    WHERE movement_type_id IN ('EP', 'RI', 'AP') AND system_ts IS NOT NULL
)
SELECT system_date, count(*) AS row_count, count(*) FILTER (fate = 'missed') AS missed_rows,
       sum(if(fate = 'timely', stems, 0))::BIGINT AS timely_stems,
       sum(if(fate = 'caught up', stems, 0))::BIGINT AS caught_up_stems,
       sum(if(fate = 'missed', stems, 0))::BIGINT AS missed_stems,
       count(*) FILTER (work_date IS DISTINCT FROM system_date) AS other_day_rows
FROM classed
GROUP BY system_date
