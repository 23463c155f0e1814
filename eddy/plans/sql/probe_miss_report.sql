-- Probes per UTC day: found (name in people, null matching null), missed and null names.
WITH n AS (SELECT DISTINCT name FROM people),
p AS (SELECT probed_at, name, EXISTS (SELECT 1 FROM n WHERE n.name IS NOT DISTINCT FROM name_probes.name) AS found
      FROM name_probes)
SELECT CAST(make_timestamp(epoch_us(probed_at)) AS DATE) AS day, count(*)::BIGINT AS probes,
       count(*) FILTER (WHERE found)::BIGINT AS found, count(*) FILTER (WHERE NOT found)::BIGINT AS missed,
       count(*) FILTER (WHERE name IS NULL)::BIGINT AS null_names
FROM p GROUP BY 1
