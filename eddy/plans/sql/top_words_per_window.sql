-- {words}
, c AS (SELECT arrived_at - to_microseconds(epoch_us(arrived_at) % 3600000000) AS window_start, word, count(*)::BIGINT AS count
        FROM words GROUP BY 1, 2)
SELECT window_start, rank::INTEGER AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word ASC) AS rank FROM c)
WHERE rank <= 10
