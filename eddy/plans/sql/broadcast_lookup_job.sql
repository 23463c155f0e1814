-- Every probe with the age of its name's last-loaded row (null names match), found and 'name,age'.
WITH d AS (SELECT name, arg_max({'v': age}, person_seq).v AS age, true AS hit FROM people GROUP BY name)
SELECT p.probe_id, p.name, d.age, coalesce(d.hit, false) AS found,
       coalesce(p.name, 'null') || ',' || coalesce(d.age::VARCHAR, 'null') AS text
FROM name_probes p LEFT JOIN d ON d.name IS NOT DISTINCT FROM p.name
