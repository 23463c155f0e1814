-- Each key's change in force at 2026-05-07 12:00 UTC.
SELECT rule_key, arg_max({'v': rule_value}, rule_seq).v AS rule_value, max(rule_seq) AS rule_seq
FROM rule_updates WHERE changed_at <= TIMESTAMPTZ '2026-05-07 12:00:00+00' GROUP BY rule_key
