"""Mixing sources to target weights by fitting subset sums.

Every source gets a budget in words. Its documents are counted by exact
length; from these counts follows how many documents of each length the mix
takes, so that the taken words meet the budget as closely as whole documents
allow. Which documents of a length are taken follows a seeded order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A source gives at most so many times its own size.
MOST_REPEATS = 3
#: Twice the words of a budget that are held back and fitted exactly.
EXACT_WORDS = 1 << 16
#: Lengths times budget up to which all sums of documents are tried.
ALL_SUMS = 1 << 32
#: Documents of one length and source are ordered in parts of about this hash share.
PARTS = 256


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and the controls 09-0D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_REPEATS) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size``.

    Sources, by code point and null last, weigh ``weights`` in turn. They share
    the sum of all sizes by weight; a target stops at ``most`` times its source
    and the others share the excess by weight, until no target is above that.

    The sources that stop are those with the least room for their weight. With
    sources in that order, a running sum gives the share per weight that is
    left if all before one stop, and the first source whose own room exceeds
    its share tells the final one.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))) + 1).cast("int"))
    room = F.col("source_size") * float(most)
    by_room = Window.orderBy("_room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rows = sizes.withColumn("_weight", turn.cast("double")).withColumn("_room", room / F.col("_weight"))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(before), F.lit(0.0))
    weight = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    level = F.min(F.when(F.col("_share") <= F.col("_room"), F.struct("_room", "_share"))).over(everything)["_share"]
    return (
        rows.withColumn("_share", left / weight)
        .withColumn("_level", level)
        .withColumn("target", F.least(room, F.coalesce(F.col("_level"), F.col("_room")) * F.col("_weight")))
        .drop("_weight", "_room", "_share", "_level")
    )


def _nearest_sum(lengths: np.ndarray, counts: np.ndarray, budget: int, order: np.ndarray) -> np.ndarray:
    """How many of each length give the largest sum up to ``budget``: a bounded knapsack, lengths taken in ``order``.

    Bit ``s`` of a number tells whether the lengths so far reach the sum ``s``.
    """
    reached, within, lots, taken = 1, (1 << (budget + 1)) - 1, [], counts * 0
    for i in order:
        spare, lot = min(int(counts[i]), budget // int(lengths[i])), 1
        while spare > 0 and not reached >> budget & 1:
            lot = min(lot, spare)
            new = (reached << (lot * int(lengths[i]))) & within & ~reached
            if new:
                lots.append((i, lot, new))
                reached |= new
            spare, lot = spare - lot, lot * 2
    left = reached.bit_length() - 1
    for i, lot, new in reversed(lots):
        if new >> left & 1:
            taken[i] += lot
            left -= lot * int(lengths[i])
    return taken


def fit_counts(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0) -> np.ndarray:
    """How many documents of each length to take, at most ``counts``, for a sum close to ``budget`` from below.

    From the longest documents to the shortest, each length gives its rounded
    share of what is then left of the budget, so that shorter documents make up
    for the rounding. A part of the budget is held back and filled by a bounded
    knapsack over the remaining documents. Where that does not meet the budget,
    a knapsack over all documents is tried, if it is small enough. All lengths
    must be positive.
    """
    total = int(lengths @ counts)
    if budget >= total:
        return counts.copy()
    held = min(budget, EXACT_WORDS) // 2
    taken, left, room = counts * 0, budget - held, total
    for i in np.argsort(-lengths):
        length, own = int(lengths[i]), int(counts[i])
        room -= own * length
        share = (2 * own * left + room + own * length) // (2 * (room + own * length))
        # Shorter documents must be able to fill what this length leaves.
        taken[i] = min(max(share, -((room - left) // length)), own, left // length)
        left -= int(taken[i]) * length
    order = np.random.default_rng(seed).permutation(len(lengths))
    taken += _nearest_sum(lengths, counts - taken, left + held, order)
    if int(lengths @ taken) < budget and len(lengths) * budget <= ALL_SUMS:
        return _nearest_sum(lengths, counts, budget, order)
    return taken


def nearest_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """As :func:`fit_counts`, but the sum may also lie above ``budget`` where that is nearer.

    What is left out of a sum from above is a sum from below for the rest of all words.
    """
    below = fit_counts(lengths, counts, budget)
    missing = budget - int(lengths @ below)
    if missing <= 0:
        return below
    above = counts - fit_counts(lengths, counts, int(lengths @ counts) - budget)
    return above if int(lengths @ above) - budget < missing else below


def _plan(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per source: its lengths with the number of documents to take once more than ``passes`` times."""
    for rows in groups:
        for key, own in rows.groupby("_key", sort=False):
            lengths = np.array(own["lengths"].iloc[0], np.int64)
            counts = np.array(own["counts"].iloc[0], np.int64)
            order = np.argsort(lengths)
            lengths, counts = lengths[order], counts[order]
            budget = round(float(own["target"].iloc[0]))
            total = int(lengths @ counts)
            passes, rest = divmod(budget, total) if total else (0, 0)
            more = nearest_counts(lengths, counts, rest) if total else counts * 0
            yield pd.DataFrame({"_key": key, "_length": lengths, "_passes": passes, "_more": more})


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    most: int = MOST_REPEATS,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """The rows of ``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix holds a document, 0 to ``most``. The
    taken words of a source come within one document of its target, and mostly
    meet it exactly. Null is a source of its own, as is the empty string.
    Texts that are null or without words have size 0 and are not taken.
    Repeated rows are documents of their own. Reruns give the same mix.
    Columns of ``docs`` with the names of added ones are replaced.
    """
    added = ["size", "source_size", "target", "copies"]
    salt = F.xxhash64(F.lit(seed), F.col(id_column))
    rows = docs.drop(*added).withColumns(
        {
            "size": word_count(F.col(text_column)),
            "_key": F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("")),
            "_order": salt,
            "_part": F.pmod(salt, F.lit(PARTS)).cast("int"),
        }
    )
    counted = rows.groupBy("_key", F.col("size").alias("_length"), "_part").agg(F.count("*").alias("_n"))
    by_length = counted.groupBy("_key", "_length").agg(F.sum("_n").alias("_n"))
    histograms = by_length.groupBy("_key").agg(
        F.sum(F.col("_length") * F.col("_n")).alias("source_size"),
        F.collect_list(F.when(F.col("_length") > 0, F.col("_length"))).alias("lengths"),
        F.collect_list(F.when(F.col("_length") > 0, F.col("_n"))).alias("counts"),
    )
    named = histograms.withColumn("source", F.when(F.col("_key") != "", F.substring("_key", 2, 1 << 30)))
    # Only names and sizes of the sources meet in one task, not their tables of lengths.
    targets = source_targets(named.select("_key", "source", "source_size"), weights, most)
    plan = histograms.join(targets.select("_key", "target"), "_key").select("_key", "target", "lengths", "counts").mapInPandas(
        _plan, "_key string, _length long, _passes long, _more long"
    )
    # The documents of a length are taken part after part until their number is reached.
    before = Window.partitionBy("_key", "_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    quotas = (
        counted.join(plan, ["_key", "_length"])
        .withColumn("_quota", F.col("_more") - F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select("_key", F.col("_length").alias("size"), "_part", "_passes", "_quota")
    )
    place = F.row_number().over(Window.partitionBy("_key", "size", "_part").orderBy("_order", id_column))
    return (
        rows.withColumn("_place", place)
        .join(quotas, ["_key", "size", "_part"], "left")
        .withColumn("copies", F.coalesce(F.col("_passes") + (F.col("_place") <= F.col("_quota")).cast("long"), F.lit(0)))
        .join(targets.select("_key", "source_size", "target"), "_key")
        .select(*[c for c in docs.columns if c not in added], *added)
    )


def take_mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """The rows of the mix, with all columns of ``docs``; a document that the mix holds twice is there twice.

    Null and empty texts have no words and are not taken. Null is a source and
    an id of its own. An empty table gives an empty table.
    """
    row = docs.select("doc_id", "text", "source", F.struct("*").alias("_row"))
    mixed = mix_sources(row, weights, most, seed).filter("copies > 0")
    return mixed.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")
