WITH e AS (SELECT DISTINCT * FROM order_events),
-- The value in force from each instant on: of changes at one instant, the last.
c AS (
  SELECT rule_key, changed_at, max(rule_seq) AS rule_seq, arg_max(coalesce(rule_value, ''), rule_seq) LIKE 'hold:%' AS held
  FROM rule_updates GROUP BY rule_key, changed_at),
own AS (
  SELECT e.*, arg_max(c.held, c.rule_seq) AS held, max(c.rule_seq) AS rule_seq
  FROM e LEFT JOIN c ON c.rule_key = e.order_key AND c.changed_at <= e.event_ts
  GROUP BY e.event_id, e.event_ts, e.order_key, e.payload)
SELECT event_id, event_ts, order_key, payload, CASE WHEN held THEN rule_seq END AS hold_seq,
       CASE WHEN held THEN (SELECT min(changed_at) FROM c WHERE rule_key = order_key AND changed_at > event_ts AND NOT c.held)
            ELSE event_ts END AS dispatched_at
FROM own
