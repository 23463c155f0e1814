-- {words}
SELECT word, count(*)::BIGINT AS count FROM words GROUP BY word
