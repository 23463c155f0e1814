-- Every order event in partition 0.
SELECT event_id, order_key, payload, 0::INTEGER AS partition FROM order_events
