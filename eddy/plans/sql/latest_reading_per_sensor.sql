-- The row of each sensor with the greatest arrived_at, ties by the greatest reading_id.
SELECT sensor_key, reading_id, reading, arrived_at FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_key ORDER BY arrived_at DESC, reading_id DESC) AS rn FROM readings)
WHERE rn = 1
