-- The snapshot at 2026-05-07 12:00 UTC as one map, with the highest change number.
WITH s AS (SELECT rule_key, arg_max({'v': rule_value}, rule_seq).v AS rule_value, max(rule_seq) AS rule_seq
           FROM rule_updates WHERE changed_at <= TIMESTAMPTZ '2026-05-07 12:00:00+00' GROUP BY rule_key)
SELECT map_from_entries(list({'k': rule_key, 'v': rule_value})) AS rules, max(rule_seq) AS version FROM s
