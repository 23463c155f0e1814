-- Each distinct change with the time of its key's next change.
WITH ch AS (SELECT DISTINCT ON (rule_seq) * FROM rule_updates)
SELECT rule_seq, rule_key, rule_value, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY rule_key ORDER BY rule_seq) AS valid_to
FROM ch
