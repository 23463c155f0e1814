-- Readings arriving more than an hour after measurement, per sensor and UTC arrival day.
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM readings),
l AS (SELECT sensor_key, arrived_at, epoch_us(arrived_at) - epoch_us(recorded_at) AS d FROM r
      WHERE epoch_us(arrived_at) - epoch_us(recorded_at) > 3600000000)
SELECT sensor_key, CAST(make_timestamp(epoch_us(arrived_at)) AS DATE) AS day, count(*)::BIGINT AS late_readings,
       max(d // 1000000)::BIGINT AS max_delay_s
FROM l GROUP BY 1, 2
