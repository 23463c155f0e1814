-- One row per event_id.
SELECT DISTINCT ON (event_id) * FROM order_events
