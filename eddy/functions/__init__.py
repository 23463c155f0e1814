"""Column expressions shared by the operators: tokenizing, time buckets and text forms."""

from eddy.functions.text import SEPARATOR, format_pair, join_longs, words
from eddy.functions.time import bucket_index, floor_time, seconds_of

__all__ = [
    "SEPARATOR", "bucket_index", "floor_time", "format_pair", "join_longs",
    "seconds_of", "words",
]
