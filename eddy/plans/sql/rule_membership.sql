-- {rules}
SELECT event_id, event_ts, order_key, payload FROM m
