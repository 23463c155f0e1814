-- {rules}
SELECT event_id, event_ts, order_key, rule_seq, rule_value FROM m
