-- Distinct non-null lines, each with one trailing carriage return removed.
SELECT regexp_replace(line, '\r$', '') AS line FROM (SELECT DISTINCT ON (line_id) line FROM text_lines WHERE line IS NOT NULL)
