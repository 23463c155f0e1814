"""DataFrame operators. Each takes and returns DataFrames and works in batch; see ``eddy.streaming`` for stream forms."""
