SELECT to_timestamp((epoch_us(event_ts) // 3600000000) * 3600) AS hour_start, count(DISTINCT event_id) AS events, 0 AS partition
FROM order_events GROUP BY hour_start
