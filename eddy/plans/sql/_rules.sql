-- Distinct rule changes and events, and each event's rule in force (shared by the rule queries).
WITH ch AS (SELECT DISTINCT ON (rule_seq) * FROM rule_updates),
ev AS (SELECT DISTINCT ON (event_id) * FROM order_events),
m AS (
  SELECT e.event_id, e.event_ts, e.order_key, e.payload,
         arg_max({'v': c.rule_seq}, c.rule_seq).v AS rule_seq,
         arg_max({'v': c.rule_value}, c.rule_seq).v AS rule_value
  FROM ev e JOIN ch c ON c.rule_key = e.order_key AND c.changed_at <= e.event_ts
  GROUP BY ALL)
