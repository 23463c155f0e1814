-- Each key's change with the highest rule_seq.
SELECT rule_key, arg_max({'v': rule_value}, rule_seq).v AS rule_value, max(rule_seq) AS rule_seq,
       arg_max({'v': changed_at}, rule_seq).v AS changed_at
FROM rule_updates GROUP BY rule_key
