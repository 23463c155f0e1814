-- Every third reading > 100 within each shard reading_id mod 4, in arrival order.
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM readings),
h AS (
  SELECT ((reading_id % 4 + 4) % 4)::INTEGER AS shard, sensor_key, reading, reading_id, arrived_at,
         row_number() OVER (PARTITION BY (reading_id % 4 + 4) % 4 ORDER BY arrived_at, reading_id) AS rn
  FROM r WHERE reading IS NOT NULL AND reading > 100)
SELECT shard, ((rn - 1) // 3)::BIGINT AS alert_no,
       list({'sensor_key': sensor_key, 'reading': reading} ORDER BY rn) AS records,
       list(reading_id ORDER BY rn) AS reading_ids,
       max(arrived_at) AS fired_at
FROM h GROUP BY shard, (rn - 1) // 3 HAVING count(*) = 3
