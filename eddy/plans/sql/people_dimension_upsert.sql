-- One row per name (nulls together), from the row with the highest person_seq.
SELECT name, arg_max({'v': age}, person_seq).v AS age, max(person_seq) AS person_seq,
       arg_max({'v': registered_at}, person_seq).v AS registered_at
FROM people GROUP BY name
