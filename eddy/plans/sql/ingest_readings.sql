-- One row per reading_id among readings with a value.
SELECT DISTINCT ON (reading_id) * FROM readings WHERE reading IS NOT NULL
