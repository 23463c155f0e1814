-- Every order event once per consumer 0-3, in the partition of that consumer.
SELECT event_id, order_key, payload, r::INTEGER AS replica, r::INTEGER AS partition
FROM order_events, range(4) t(r)
