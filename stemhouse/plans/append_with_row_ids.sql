SELECT row_number() OVER (ORDER BY arrived_ts >= TIMESTAMP '2021-01-01 00:00:00', movement_id) AS row_id, *
FROM movements
