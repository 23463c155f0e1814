-- Every third reading >= 100 of each sensor, in arrival order; repeats of a reading_id count once.
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM readings),
h AS (
  SELECT sensor_key, reading, reading_id, arrived_at,
         row_number() OVER (PARTITION BY sensor_key ORDER BY arrived_at, reading_id) AS rn
  FROM r WHERE reading IS NOT NULL AND reading >= 100)
SELECT sensor_key, ((rn - 1) // 3)::BIGINT AS alert_no,
       list(reading ORDER BY rn) AS readings,
       list(reading_id ORDER BY rn) AS reading_ids,
       max(arrived_at) AS fired_at
FROM h GROUP BY sensor_key, (rn - 1) // 3 HAVING count(*) = 3
