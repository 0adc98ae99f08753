SELECT *
FROM movements
WHERE (work_date >= DATE '2021-01-01' AND hour(system_ts) >= 13) IS NOT TRUE
  AND (work_date < DATE '2020-01-01') IS NOT TRUE
