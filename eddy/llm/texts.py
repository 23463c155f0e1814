"""Vectorised work on whole texts inside Arrow batches.

Texts are handled as UTF-8 bytes. A batch is cut into pieces of bounded size,
so that memory in a task does not depend on how long its texts are (a single
text is never cut). Words are runs of bytes other than space and the controls
``09``-``0D``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

#: Bytes of text handled at once in a task.
PIECE_BYTES = 1 << 20
#: Rows in an Arrow batch of whole texts.
BATCH_ROWS = 512

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1


def prepare(spark: SparkSession) -> SparkSession:
    """Keep Arrow batches small enough for whole texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a multiply and shift finaliser)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the texts, and where each begins (one offset more than texts). Null is empty."""
    texts = texts.cast(pa.string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, at, data = texts.buffers()
    at = np.frombuffer(at, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, at - at[0]


def pieces(texts: pa.Array, most: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``most`` bytes; a longer text has a range of its own."""
    _, at = raw(texts)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + most, "right")) - 1)
        yield begin, end
        begin = end


def map_texts(
    docs: DataFrame, keep: dict[str, Column], text: Column, added: str, work: Callable[..., list[pa.Array]], *also: str
) -> DataFrame:
    """Columns ``keep`` of each row, then the columns ``added`` (DDL) that ``work`` makes from the texts.

    ``work`` gets the texts of some rows, then their values of the kept columns
    ``also``, and returns one array for each added column. Input columns other than those named are not read.
    """
    rows = docs.select(*[c.alias(name) for name, c in keep.items()], text.cast("string").alias("_text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    names, n = [*keep, *[part.split()[0] for part in _split(added)]], len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(n)
            for begin, end in pieces(texts):
                own = [batch.column(i).slice(begin, end - begin) for i in range(n)]
                more = [own[names.index(name)] for name in also]
                yield pa.RecordBatch.from_arrays(own + work(texts.slice(begin, end - begin), *more), names)

    return rows.mapInArrow(run, f"{kept}, {added}" if kept else added)


def _split(ddl: str) -> list[str]:
    """Column definitions of a DDL string; commas inside ``<>`` do not part them."""
    parts, depth, last = [], 0, 0
    for i, c in enumerate(ddl):
        depth += (c == "<") - (c == ">")
        if c == "," and not depth:
            parts.append(ddl[last:i])
            last = i + 1
    return [*parts, ddl[last:]]


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    inverse = pow(_BASE, -1, 1 << 64)
    steps = np.ones((2, 1 << bits), np.uint64)
    steps[0, 1:], steps[1, 1:] = _BASE, inverse
    return tuple(np.multiply.accumulate(steps, axis=1))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`range_hash` takes the hash of any byte range."""
    forward, _ = _powers(max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * forward[: len(data)], out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges; equal bytes have equal hashes wherever they stand."""
    _, back = _powers(max(20, int(len(sums) - 1).bit_length()))
    return scramble((sums[end] - sums[begin]) * back[begin] + (end - begin).astype(np.uint64))


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end byte of each word, and the number of the first word of each text (one more than texts)."""
    space = IS_SPACE[data]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[at[at < len(data)]] = True
    after[at[at > 0] - 1] = True
    begin, end = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    return begin, end, np.searchsorted(begin, at)


def words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of the first word of each text."""
    data, at = raw(texts)
    begin, end, first = word_spans(data, at)
    return range_hash(prefix_sums(LOWER[data] if lower else data), begin, end), first


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` words in a row, and the text of each. A shorter text has one, of all its words."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = scramble(out * np.uint64(3) + hashes[k : k + n])
    whole = text[:n] == text[width - 1 :]
    out, of = out[whole], text[:n][whole]
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < width))
    if len(short):
        own = []
        for i in short:
            h = np.zeros(1, np.uint64)
            for w in hashes[first[i] : first[i + 1]]:
                h = scramble(h * np.uint64(3) + w)
            own.append(h[0] ^ np.uint64(first[i + 1] - first[i]))
        out, of = np.concatenate([out, np.array(own, np.uint64)]), np.concatenate([of, short])
    return out, of


def distinct(hashes: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each hash once for each text, ordered by text, then hash."""
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
    return hashes[new], of[new]


def sorted_distinct(keys: np.ndarray) -> np.ndarray:
    """Each key once, in order."""
    keys = np.sort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return keys[new]
