-- The printed line of each keyed alert: (key超过指定阈值,[v1, v2, v3]).
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM readings),
h AS (
  SELECT sensor_key, reading,
         row_number() OVER (PARTITION BY sensor_key ORDER BY arrived_at, reading_id) AS rn
  FROM r WHERE reading IS NOT NULL AND reading >= 100),
a AS (
  SELECT sensor_key, list(reading ORDER BY rn) AS readings
  FROM h GROUP BY sensor_key, (rn - 1) // 3 HAVING count(*) = 3)
SELECT '(' || sensor_key || '超过指定阈值' || ',[' || array_to_string(readings, ', ') || '])' AS line FROM a
