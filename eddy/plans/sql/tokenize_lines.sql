-- {words}
SELECT line_id, position, word FROM words
