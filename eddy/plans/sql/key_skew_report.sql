-- Sensors holding at least 1% of all distinct readings.
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM readings),
k AS (SELECT sensor_key, count(*) AS rows, count(*) FILTER (WHERE reading >= 100) AS hits FROM r GROUP BY 1)
SELECT sensor_key, rows::BIGINT AS rows, rows / (SELECT sum(rows) FROM k) AS share, hits::BIGINT AS hits
FROM k WHERE rows / (SELECT sum(rows) FROM k) >= 0.01
