-- Each people row as a single-entry map; null for a null name.
SELECT person_seq, CASE WHEN name IS NULL THEN NULL ELSE map([name], [age]) END AS entry FROM people
