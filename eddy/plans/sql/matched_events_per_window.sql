-- {rules}
SELECT order_key, event_ts - to_microseconds(epoch_us(event_ts) % 60000000) AS window_start,
       count(*)::BIGINT AS matches, count(DISTINCT rule_value)::BIGINT AS distinct_values
FROM m GROUP BY 1, 2
