"""Named queries over the event tables.

Every query is a function ``(spark, base_dir) -> DataFrame`` that reads the
tables it needs from ``base_dir`` and composes operators from
``eddy.operators`` (batch) or ``eddy.streaming`` (stream jobs, which write
their output under the session's ``spark.checkpoint.dir`` and return it).
"""
