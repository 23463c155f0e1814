WITH numbered AS (SELECT row_number() OVER (ORDER BY event_id) AS value, event_id FROM order_events)
SELECT value, event_id, replica::INT AS replica, replica::INT AS partition FROM numbered, range(4) AS r(replica)
