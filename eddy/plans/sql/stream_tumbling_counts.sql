-- Per sensor and 5-second window of recorded_at: readings, hits (>= 100) and sum; repeats count once.
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM readings)
SELECT sensor_key,
       recorded_at - to_microseconds(epoch_us(recorded_at) % 5000000) AS window_start,
       recorded_at - to_microseconds(epoch_us(recorded_at) % 5000000) + to_microseconds(5000000) AS window_end,
       count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE reading >= 100)::BIGINT AS hits,
       sum(reading)::BIGINT AS total
FROM r GROUP BY 1, 2, 3
