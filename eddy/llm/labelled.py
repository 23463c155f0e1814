"""Bounded samples of labelled texts, on which small models are fitted."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: Column, folds: int) -> Column:
    """A number from 0 to ``folds - 1`` that follows from the id alone."""
    return F.pmod(F.crc32(F.coalesce(id_column.cast("string"), F.lit(""))), F.lit(folds)).cast("int")


def draw_labelled(
    docs: DataFrame, labels: DataFrame, target: str, most: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(_id, label, text)`` of the rows of ``docs`` with one of at most ``most`` labelled ids, the same on each run.

    The ids are drawn first, in the order of a hash, and only their texts are
    fetched. Rows with a null id or label are left out.
    """
    drawn = (
        labels.select(F.col(id_column).alias("_id"), F.col(target).cast("int").alias("label"))
        .dropna()
        .groupBy("_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(most)
    )
    # The drawn ids are at most ``most`` rows of two numbers.
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).cast("string").alias("text"))
    return texts.join(F.broadcast(drawn), "_id").select("_id", "label", "text")


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, most: int) -> pa.Table:
    """``text`` and ``label`` of at most ``most`` rows that :func:`draw_labelled` draws, whole texts."""
    drawn = draw_labelled(docs, labels, target, most)
    return drawn.orderBy(F.xxhash64("_id"), "_id", "text").select("text", "label").limit(most).toArrow()
