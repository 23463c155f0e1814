"""eddy: keyed event and stream analytics on Spark.

Composable ``DataFrame -> DataFrame`` operators for windowed word and event
counts, threshold alerts (per key, per shard or across a whole stream, with
optional expiry), lookups against a small dimension, matching against a rule
table that changes over time with delayed follow-ups, and explicit control of
how rows are partitioned and replicated. Batch forms use Spark's built-in
expressions; stream forms run on Structured Streaming with checkpointed state.
"""

__version__ = "0.1.0"
