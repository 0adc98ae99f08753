SELECT *, system_ts::DATE AS system_date,
       CASE WHEN arrived_ts <= TIMESTAMP '2021-02-04 00:05:00' THEN 1
            WHEN arrived_ts <= TIMESTAMP '2021-02-04 14:05:00' THEN 2
            ELSE 3 END AS run_no
FROM movements
