-- {words}
SELECT word, count(*)::BIGINT AS count, word || ' : ' || count(*)::VARCHAR AS text FROM words GROUP BY word
