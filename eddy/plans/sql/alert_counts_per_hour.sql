-- Keyed alerts (every third reading >= 100 per sensor) counted per sensor and hour of firing.
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM readings),
h AS (
  SELECT sensor_key, arrived_at,
         row_number() OVER (PARTITION BY sensor_key ORDER BY arrived_at, reading_id) AS rn
  FROM r WHERE reading IS NOT NULL AND reading >= 100)
SELECT sensor_key, arrived_at - to_microseconds(epoch_us(arrived_at) % 3600000000) AS hour_start,
       count(*)::BIGINT AS alerts
FROM h WHERE rn % 3 = 0 GROUP BY 1, 2
