WITH a AS (
  SELECT DISTINCT user_id, ts, event_id, event_type FROM events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_id IS NOT NULL AND event_type IS NOT NULL),
l AS (
  SELECT *, lag(event_type) OVER w AS type_1, lag(event_type, 2) OVER w AS type_2, lag(event_id) OVER w AS id_1, lag(event_id, 2) OVER w AS id_2
  FROM a WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, event_type))
SELECT user_id, 'bought' AS pattern, ts AS matched_at, event_id, [id_2, id_1, event_id] AS event_ids
FROM l WHERE type_2 = 'view' AND type_1 = 'click' AND event_type = 'purchase'
UNION ALL
SELECT user_id, 'trouble', ts, event_id, CASE WHEN ts < TIMESTAMP '2024-01-16' THEN [id_1, event_id] ELSE [id_2, id_1, event_id] END
FROM l WHERE type_1 = 'error' AND event_type = 'error' AND (ts < TIMESTAMP '2024-01-16' OR type_2 = 'error')
