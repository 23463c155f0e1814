-- {rules}
, f AS (SELECT DISTINCT order_key, event_ts + INTERVAL 2 SECOND AS fire_ts FROM m)
SELECT f.order_key, f.fire_ts,
       (SELECT max(rule_seq) FROM ch WHERE ch.changed_at <= f.fire_ts)::BIGINT AS rules_version,
       (SELECT count(DISTINCT rule_key) FROM ch WHERE ch.changed_at <= f.fire_ts)::BIGINT AS rule_count,
       (SELECT arg_max({'v': rule_value}, rule_seq).v FROM ch WHERE ch.rule_key = f.order_key AND ch.changed_at <= f.fire_ts) AS rule_value
FROM f
