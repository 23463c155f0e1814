-- Words of each distinct non-null line (shared by the word queries): drop one trailing CR, split at
-- single ASCII white-space characters, drop trailing empty words; '' gives one empty word.
WITH l AS (SELECT DISTINCT ON (line_id) line_id, arrived_at, regexp_replace(line, '\r$', '') AS body
           FROM text_lines WHERE line IS NOT NULL),
t AS (SELECT line_id, arrived_at, body, regexp_replace(body, '[ \t\n\x0B\f\r]+$', '') AS trimmed FROM l),
s AS (SELECT line_id, arrived_at,
             CASE WHEN body = '' THEN ['']
                  WHEN trimmed = '' THEN []::VARCHAR[]
                  ELSE string_split_regex(trimmed, '[ \t\n\x0B\f\r]') END AS ws
      FROM t),
words AS (SELECT line_id, arrived_at, (generate_subscripts(ws, 1) - 1)::INTEGER AS position, unnest(ws) AS word FROM s)
