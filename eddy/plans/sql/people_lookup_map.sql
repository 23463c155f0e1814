-- All non-null names mapped to the age of their last-loaded row.
WITH d AS (SELECT name, arg_max({'v': age}, person_seq).v AS age FROM people WHERE name IS NOT NULL GROUP BY name)
SELECT (SELECT map_from_entries(list({'k': name, 'v': age})) FROM d) AS ages,
       (SELECT count(*) > 0 FROM people WHERE name IS NULL) AS has_null_name
