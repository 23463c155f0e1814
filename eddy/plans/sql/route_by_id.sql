-- Every order event with partition event_id mod 2 (non-negative).
SELECT event_id, order_key, payload, ((event_id % 2 + 2) % 2)::INTEGER AS partition FROM order_events
