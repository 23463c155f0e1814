-- Keyed alerts whose buffered hits expire one second after arrival. Hit rn is a candidate when
-- hit rn-2 is still alive; firings are chosen greedily, each at least three hits after the last.
WITH RECURSIVE r AS (SELECT DISTINCT ON (reading_id) * FROM readings),
h AS (
  SELECT sensor_key, reading, reading_id, arrived_at,
         row_number() OVER w AS rn,
         coalesce(lag(arrived_at, 2) OVER w + INTERVAL 1 SECOND > arrived_at, false) AS fresh
  FROM r WHERE reading IS NOT NULL AND reading >= 100
  WINDOW w AS (PARTITION BY sensor_key ORDER BY arrived_at, reading_id)),
fire(sensor_key, rn, k) AS (
  SELECT sensor_key, min(rn), 0 FROM h WHERE fresh GROUP BY 1
  UNION ALL
  SELECT f.sensor_key, (SELECT min(h.rn) FROM h WHERE h.sensor_key = f.sensor_key AND h.fresh AND h.rn >= f.rn + 3), f.k + 1
  FROM fire f WHERE f.rn IS NOT NULL)
SELECT f.sensor_key, f.k::BIGINT AS alert_no,
       list(h.reading ORDER BY h.rn) AS readings,
       list(h.reading_id ORDER BY h.rn) AS reading_ids,
       max(h.arrived_at) AS fired_at
FROM fire f JOIN h ON h.sensor_key = f.sensor_key AND h.rn BETWEEN f.rn - 2 AND f.rn
WHERE f.rn IS NOT NULL
GROUP BY f.sensor_key, f.k
