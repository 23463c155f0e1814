WITH r AS (
  SELECT DISTINCT reading_id, sensor_key, reading, recorded_at, arrived_at FROM readings),
arrived AS (
  SELECT sensor_key, (recorded_at AT TIME ZONE 'UTC')::DATE AS day, (arrived_at AT TIME ZONE 'UTC')::DATE AS published_on,
         count(*) AS readings, count(*) FILTER (reading >= 100) AS hits, sum(reading) AS total
  FROM r GROUP BY ALL)
SELECT sensor_key, day, published_on, row_number() OVER w - 1 AS revision, (sum(readings) OVER w)::BIGINT AS readings,
       (sum(hits) OVER w)::BIGINT AS hits, (sum(total) OVER w)::BIGINT AS total
FROM arrived WINDOW w AS (PARTITION BY sensor_key, day ORDER BY published_on)
