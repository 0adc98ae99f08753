WITH runs (run_ts, first_hour) AS (
    VALUES (TIMESTAMP '2021-02-03 14:00:00', TIMESTAMP '-infinity'),
           (TIMESTAMP '2021-02-04 00:05:00', TIMESTAMP '2021-02-03 00:00:00'),
           (TIMESTAMP '2021-02-04 13:35:00', TIMESTAMP '2021-02-04 13:00:00'),
           (TIMESTAMP '2021-02-04 14:05:00', TIMESTAMP '2021-02-04 13:00:00')
), batches AS (
    SELECT run_ts, first_hour, date_trunc('hour', system_ts) AS system_hour, work_date,
           movement_type_id, movement_kind, postharvest_id, block_id, farm_id, variety_id, grade_id,
           cut_type, brand, sum(stems)::BIGINT AS stems
    FROM movements
    JOIN runs ON system_ts BETWEEN first_hour AND run_ts AND arrived_ts <= run_ts
    WHERE movement_type_id IN ('EP', 'RI', 'AP')
    GROUP BY ALL
), used AS (
    SELECT 'brand' AS list_name, brand AS member, min(run_ts) AS first_run FROM batches GROUP BY ALL
    UNION ALL
    SELECT 'cut_type', cut_type, min(run_ts) FROM batches GROUP BY ALL
), listed AS (
    SELECT u.list_name, u.member, u.first_run, min(c.entry_id) AS id
    FROM used u
    LEFT JOIN code_lists c ON c.list_name = u.list_name AND c.entry_text IS NOT DISTINCT FROM u.member
    GROUP BY ALL
), members AS (
    SELECT list_name, member, coalesce(
        id,
        (SELECT coalesce(max(entry_id), 0) FROM code_lists c WHERE c.list_name = listed.list_name)
        + row_number() OVER (PARTITION BY list_name, id IS NULL ORDER BY first_run, member NULLS LAST)
    ) AS id
    FROM listed
), writing_runs AS (
    SELECT DISTINCT run_ts, first_hour FROM batches
)
SELECT strftime(work_date, '%Y%m%d')::INTEGER AS date_key, hour(system_hour)::INTEGER AS hour,
       movement_type_id, stems, movement_kind, grade_id, postharvest_id, variety_id, f.company_id,
       (SELECT max(geo_id) FROM geography g WHERE g.block_id IS NOT DISTINCT FROM t.block_id) AS geo_id,
       c.id AS cut_type_id, b.id AS brand_id, run_ts, system_hour
FROM batches t
JOIN members c ON c.list_name = 'cut_type' AND c.member IS NOT DISTINCT FROM t.cut_type
JOIN members b ON b.list_name = 'brand' AND b.member IS NOT DISTINCT FROM t.brand
LEFT JOIN (
    FROM farms WHERE company_id IN (SELECT entry_id FROM code_lists WHERE list_name = 'company')
) f USING (farm_id)
WHERE NOT EXISTS (FROM writing_runs w WHERE w.run_ts > t.run_ts AND w.first_hour <= t.system_hour)
