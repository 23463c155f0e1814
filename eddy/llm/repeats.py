"""Removing every long string that occurs more than once in a corpus.

A string of ``least`` bytes is found by an anchor inside it: of all its
``GRAM``-byte pieces the one with the smallest hash. Neighbouring strings share
an anchor, and what they cover together is a context. Equal strings have equal
anchors, so only contexts with the same anchor need to meet:

* a context that occurs twice is repeated as a whole;
* different contexts of one anchor go to one bucket, where a suffix array with
  common-prefix lengths is built over them. A stack scan over its intervals
  keeps those whose occurrences differ in the byte before them: these are the
  maximal repeats, each with all its occurrences.

An anchor with more contexts than a bucket should hold is settled by counting
the hashes of its strings instead, which needs no task to hold them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.filters import fixed_filter, may_hold, passes
from eddy.llm.scratch import Scratch
from eddy.llm.texts import map_texts, prefix_sums, range_hash, raw, scramble

#: Bytes of the pieces of which one is the anchor.
GRAM = 50
#: Bytes of different contexts that a task compares at once.
BUCKET_BYTES = 256 << 10
#: Contexts of one anchor beyond which their strings are counted by hash.
MOST_CONTEXTS = 2_000

_LOW = np.uint64(0xFFFFFFFF)
#: Symbols that the first sorting of suffixes compares.
_PACKED = 7


class Contexts(NamedTuple):
    """Contexts of some texts: their text, first and end byte in it and place in all bytes, and their hashes.

    ``before`` and ``after`` are hashes of the anchor with half of the rest of
    a string before or after it. A string that holds the anchor holds one of
    these two as well. They are 0 where a text does not reach so far.
    """

    of: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    place: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    before: np.ndarray
    after: np.ndarray


def contexts(texts: pa.Array, least: int) -> Contexts:
    """All contexts of the texts, in order."""
    data, at = raw(texts)
    sums, n = prefix_sums(data), len(data) - GRAM + 1
    if n < 1:
        return Contexts(*[np.zeros(0, np.int64)] * 4, *[np.zeros(0, np.uint64)] * 4)
    grams = range_hash(sums, np.arange(n), np.arange(GRAM, n + GRAM))
    # Smallest hash among the pieces of each string; its place in the low bits settles ties by order.
    best, width, wide = (grams & ~_LOW) | np.arange(n, dtype=np.uint64), least - GRAM + 1, 1
    while wide * 2 <= width:
        best = np.minimum(best[:-wide], best[wide:]) if len(best) > wide else best[:0]
        wide *= 2
    rest = width - wide
    best = np.minimum(best[: len(best) - rest], best[rest:]) if len(best) > rest else best[:0]
    length = np.diff(at)
    start = np.repeat(at[:-1] - np.concatenate([[0], np.cumsum(np.maximum(length - least + 1, 0))])[:-1], np.maximum(length - least + 1, 0))
    start += np.arange(len(start))
    of = np.repeat(np.arange(len(texts)), np.maximum(length - least + 1, 0))
    anchor = (best[start] & _LOW).astype(np.int64)
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (of[1:] != of[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    begin, end, of, anchor = start[first], start[last] + least, of[first], anchor[first]
    content = range_hash(sums, begin, end) ^ scramble((anchor - begin).astype(np.uint64))
    half = (least - GRAM) // 2
    sides = []
    for inside, low, high in ((anchor - half >= at[of], anchor - half, anchor + GRAM), (anchor + GRAM + half <= at[of + 1], anchor, anchor + GRAM + half)):
        side = np.zeros(len(of), np.uint64)
        side[inside] = range_hash(sums, low[inside], high[inside]) ^ np.uint64(len(sides))
        sides.append(side)
    return Contexts(of, begin - at[of], end - at[of], begin, grams[anchor], content, *sides)


def _lists(of: np.ndarray, rows: int, columns: dict[str, pa.Array]) -> pa.Array:
    """One list of structs per text; ``of`` is in order."""
    ends = np.searchsorted(of, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(list(columns.values()), list(columns)))


def suffix_array(data: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``data`` in order of their first ``most`` bytes at least, and the length that each has in common with the next one."""
    n, ranks, width = len(data), [], _PACKED
    key = np.zeros(n, np.int64)
    for i in range(width):
        # Symbols are below 511, and so many of them fill a number.
        key[: max(n - i, 0)] += data[i:].astype(np.int64) + 1 << 9 * (width - 1 - i)
    while True:
        order = np.argsort(key)
        key = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], key[1:] != key[:-1]]))[:n]
        ranks.append(rank)
        if width >= most or rank.max(initial=0) == n:
            break
        key = rank * (n + 1)
        key[: max(n - width, 0)] += rank[width:]
        width *= 2
    left, right, common = order[:-1], order[1:], np.zeros(max(n - 1, 0), np.int64)
    steps = [(rank, _PACKED << k) for k, rank in enumerate(ranks)]
    for rank, step in [*reversed(steps), *[(data, 1)] * (_PACKED - 1)]:
        a, b = left + common, right + common
        inside = np.flatnonzero(np.maximum(a, b) < n)
        same = inside[rank[a[inside]] == rank[b[inside]]]
        common[same] += step
    return order, common


def maximal_repeats(order: np.ndarray, common: np.ndarray, before: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Length and all occurrences of each repeat of at least ``least`` bytes that cannot be extended to the left.

    ``before`` holds what stands before each position, and a value of its own
    where nothing does. A scan keeps open intervals of suffixes with a growing
    common prefix on a stack; an interval is closed when the common length falls.
    """
    differs = np.zeros(len(order), np.int64)
    differs[1:] = np.cumsum(before[order[1:]] != before[order[:-1]])
    long = common >= least
    edges = np.flatnonzero(np.diff(np.concatenate([[False], long, [False]]).astype(np.int8)))
    for begin, end in zip(edges[::2], edges[1::2], strict=True):
        if differs[begin] == differs[end]:
            continue
        stack: list[tuple[int, int]] = []
        for i, length in enumerate([*common[begin:end].tolist(), 0], begin):
            start = i
            while stack and stack[-1][1] > length:
                start, closed = stack.pop()
                if differs[start] != differs[i]:
                    yield closed, order[start : i + 1]
            if length and (not stack or stack[-1][1] < length):
                stack.append((start, length))


def repeated_ranges(parts: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Part, begin and end of the ranges covered by strings of ``least`` bytes that occur twice in the parts."""
    size = np.array([len(x) for x in parts])
    at = np.concatenate([[0], np.cumsum(size + 1)])
    data = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8).astype(np.int64) + 1
    ends = at[1:] - 1
    data[ends] = 0
    order, common = suffix_array(data, int(size.max()) + 1)
    # No match goes beyond the end of its part.
    room = np.repeat(ends, size + 1) - np.arange(len(data))
    common = np.minimum(common, np.minimum(room[order[:-1]], room[order[1:]]))
    before = np.concatenate([[0], data[:-1]])
    opens = before == 0
    before[opens] = -np.arange(1, opens.sum() + 1)
    change = np.zeros(len(data) + 1, np.int64)
    for length, found in maximal_repeats(order, common, before, least):
        np.add.at(change, found, 1)
        np.add.at(change, found + length, -1)
    covered = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
    edges = np.flatnonzero(covered[1:] != covered[:-1])
    begin, end = edges[::2], edges[1::2]
    part = np.searchsorted(at, begin, "right") - 1
    return part, begin - at[part], end - at[part]


def find_repeats(docs: DataFrame, least: int = 200, text_column: str = "text") -> DataFrame:
    """``(text_hash, ranges)`` for each text that shares a string of ``least`` bytes with itself or another.

    ``ranges`` are ``(begin, end)`` in bytes; they may touch or overlap.
    ``least`` must be larger than :data:`GRAM`.
    """
    scratch, text = Scratch(docs.sparkSession, "repeats"), F.col(text_column).cast("string")

    def anchors(texts: pa.Array) -> list[pa.Array]:
        found = contexts(texts, least)
        side, of = np.concatenate([found.before, found.after]), np.concatenate([found.of, found.of])
        side, of = side[side != 0], of[side != 0]
        order = np.lexsort((side, of))
        side, of = side[order], of[order]
        new = np.ones(len(of), bool)
        new[1:] = (side[1:] != side[:-1]) | (of[1:] != of[:-1])
        twice = np.diff(np.append(np.flatnonzero(new), len(of))) > 1
        return [_lists(of[new], len(texts), {"hash": pa.array(side[new].view(np.int64)), "n": pa.array(twice + np.int8(1))})]

    seen = map_texts(docs, {}, text, "found array<struct<hash:long,n:tinyint>>", anchors).select(F.inline("found"))
    again = fixed_filter(seen.groupBy("hash").agg(F.sum("n").alias("n")).filter("n > 1"))

    def places(texts: pa.Array) -> list[pa.Array]:
        x = contexts(texts, least)
        passed = np.flatnonzero(passes(again.value, x.before) & (x.before != 0) | passes(again.value, x.after) & (x.after != 0))
        order = passed[np.lexsort((x.content[passed], x.of[passed]))]
        columns = {"begin": x.begin.astype(np.int32), "end": x.end.astype(np.int32), "anchor": x.anchor.view(np.int64), "content": x.content.view(np.int64)}
        return [_lists(x.of[order], len(texts), {k: pa.array(v[order]) for k, v in columns.items()})]

    shape = "found array<struct<begin:int,end:int,anchor:long,content:long>>"
    placed = map_texts(docs, {"text_hash": F.xxhash64(text)}, text, shape, places).select("text_hash", F.inline("found"))
    placed = scratch.save(placed.groupBy("text_hash", "begin", "end", "anchor", "content").agg(F.count("*").alias("n")))
    by_content = scratch.save(placed.groupBy("anchor", "content").agg(F.sum("n").alias("n"), F.max(F.col("end") - F.col("begin")).alias("size")))
    whole = by_content.filter("n > 1").select("content", F.lit(0).alias("from"), F.col("size").alias("to"))

    differing = by_content.groupBy("anchor").agg(F.count("*").alias("contexts"), F.min("n").alias("n"), F.sum("size").alias("bytes"))
    differing = scratch.save(differing.filter("contexts > 1 and n = 1"))
    buckets = int((differing.filter(F.col("contexts") <= MOST_CONTEXTS).agg(F.sum("bytes")).first()[0] or 0) // BUCKET_BYTES + 1)
    # The bytes of each different context are taken from one text alone.
    own = placed.join(differing.select("anchor"), "anchor").groupBy("content").agg(F.min("text_hash").alias("text_hash"))
    wanted = fixed_filter(own.select((F.col("text_hash").bitwiseXOR(F.col("content"))).alias("hash")))

    def extracts(texts: pa.Array, hashes: pa.Array) -> list[pa.Array]:
        x = contexts(texts, least)
        passed = np.flatnonzero(passes(wanted.value, x.content ^ hashes.to_numpy().view(np.uint64)[x.of]))
        passed = passed[np.unique(x.content[passed], return_index=True)[1]]
        passed = passed[np.argsort(x.of[passed], kind="stable")]
        data, size = raw(texts)[0].tobytes(), x.end - x.begin
        parts = pa.array([data[x.place[i] : x.place[i] + size[i]] for i in passed], pa.binary())
        return [_lists(x.of[passed], len(texts), {"anchor": pa.array(x.anchor[passed].view(np.int64)), "content": pa.array(x.content[passed].view(np.int64)), "bytes": parts})]

    parts = map_texts(docs, {"text_hash": F.xxhash64(text)}, text, "found array<struct<anchor:long,content:long,bytes:binary>>", extracts, "text_hash")
    # Copies of a text send the same contexts; each task sends them once.
    parts = parts.select(F.inline("found")).groupBy("anchor", "content").agg(F.min("bytes").alias("bytes"))
    parts = parts.join(differing.select("anchor", "contexts"), "anchor")

    def compare(rows: pa.Table) -> pa.Table:
        content = rows["content"].to_numpy()
        part, begin, end = repeated_ranges(rows["bytes"].to_pylist(), least)
        return pa.table({"content": content[part], "from": begin.astype(np.int32), "to": end.astype(np.int32)})

    few = parts.filter(F.col("contexts") <= MOST_CONTEXTS).withColumn("bucket", F.pmod(F.xxhash64("anchor"), F.lit(buckets)))
    partly = few.select("bucket", "content", "bytes").groupBy("bucket").applyInArrow(compare, "content long, from int, to int")

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = _binary(batch.column("bytes"))
            number = np.maximum(np.diff(at) - least + 1, 0)
            of = np.repeat(np.arange(len(number)), number)
            begin = np.arange(len(of)) - np.repeat(np.cumsum(number) - number, number)
            hashes = range_hash(prefix_sums(data), at[of] + begin, at[of] + begin + least)
            content = batch.column("content").to_numpy()[of]
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(content), pa.array(begin.astype(np.int32))], ["hash", "content", "from"])

    many = parts.filter(F.col("contexts") > MOST_CONTEXTS).select("content", "bytes")
    many = many.mapInArrow(strings, "hash long, content long, from int")
    twice = many.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash")
    counted = many.join(twice, "hash").select("content", "from", (F.col("from") + least).alias("to"))

    found = whole.union(partly).union(counted)
    absolute = placed.join(found, "content").select("text_hash", (F.col("begin") + F.col("from")).alias("begin"), (F.col("begin") + F.col("to")).alias("end"))
    return absolute.distinct().groupBy("text_hash").agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))


def _binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, and where each value begins."""
    at = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[at[0] : at[-1]], at - at[0]


def remove_repeats(docs: DataFrame, least: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for each row, without every repeated string of ``least`` bytes.

    ``kept`` holds the remaining bytes; a cut may fall inside a character, so
    it is binary. Null and empty texts have no bytes. Rows with the same text
    repeat each other. Ids, null or repeated, do not matter, and other columns
    are not read. An empty table gives an empty table.
    """
    ranges = find_repeats(docs, least, text_column)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    # Only texts that may have ranges are shuffled to meet them.
    ranges = Scratch(docs.sparkSession, "ranges").save(ranges)
    touched = may_hold(fixed_filter(ranges.select(F.col("text_hash").alias("hash"))), F.col("text_hash"))
    whole = rows.filter(~touched).select("doc_id", "text", F.lit(None).cast(ranges.schema["ranges"].dataType).alias("ranges"))
    rows = rows.filter(touched).join(ranges, "text_hash", "left").select("doc_id", "text", "ranges").union(whole)
    kind = rows.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
            for text, found in zip(batch.column("text"), batch.column("ranges").to_pylist(), strict=True):
                data, kept, done, spans = (text.as_py() or "").encode(), [], 0, 0
                for begin, end in sorted((r["begin"], r["end"]) for r in found or []):
                    if begin > done or not spans:
                        kept.append(data[done:begin])
                        spans += 1
                    done = max(done, end)
                kept = b"".join([*kept, data[done:]])
                for name, value in zip(out, (len(data), len(data) - len(kept), spans, kept), strict=True):
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(out[c], pa.int64()) for c in ("n_bytes", "n_removed", "n_spans")], pa.array(out["kept"], pa.binary())],
                ["doc_id", *out],
            )

    return rows.mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
