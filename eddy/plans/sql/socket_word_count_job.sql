-- {words}
SELECT arrived_at - to_microseconds(epoch_us(arrived_at) % 5000000) AS window_start,
       arrived_at - to_microseconds(epoch_us(arrived_at) % 5000000) + to_microseconds(5000000) AS window_end,
       word, count(*)::BIGINT AS count, word || ' : ' || count(*)::VARCHAR AS text
FROM words GROUP BY 1, 2, 3
