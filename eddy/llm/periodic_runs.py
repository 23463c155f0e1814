"""Periodic runs: stretches of text in which the same words come round again and again.

A stretch has period ``q`` if words ``q`` apart are equal. Wherever such
equalities hold for ``g`` words on end, one of the words at ``0, g, 2g, ...`` is
among them. So it is enough to ask at these grid words how far the text agrees
with itself ``q`` words later, forwards and backwards. The grid widens with the
period, which makes the number of questions a harmonic sum.

Each question asks how long two suffixes agree. Only suffixes that begin at a
few places of every thirteen are sorted. The places are chosen so that any two
words reach such places together within twelve steps: up to there the words
themselves are compared, beyond it a table of range minima over the common
prefixes of neighbouring suffixes answers at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.texts import map_texts, prefix_sums, range_hash, raw, scramble, word_spans

#: Every difference modulo 13 is the difference of two of these places.
SPAN, COVER = 13, (0, 1, 3, 9)
#: Grid words looked at in one go.
GRID_WORDS = 1 << 20

_IN_COVER = np.isin(np.arange(SPAN), COVER)
#: Steps after which two words, by their places modulo 13, both stand at a place of the cover.
_STEPS = np.array([[next(d for d in range(SPAN) if _IN_COVER[(a + d) % SPAN] and _IN_COVER[(b + d) % SPAN]) for b in range(SPAN)] for a in range(SPAN)])


class CommonPrefixes:
    """Lengths of the common prefixes of suffixes of ``symbols``, numbers from 0."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        # A symbol smaller than all others goes beyond the end.
        self.symbols = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(2 * SPAN, np.int64)])
        begin = np.flatnonzero(_IN_COVER[np.arange(n + 1) % SPAN])
        place = np.zeros(n + 1, np.int64)
        levels, width = [], SPAN
        order, rank = self._by_span(begin)
        while True:
            place[begin] = rank
            levels.append((width, place.astype(np.int32)))
            if rank.max() == len(begin):
                break
            after = np.where(begin + width <= n, place[np.minimum(begin + width, n)], 0)
            key = rank * (len(begin) + 1) + after
            order = np.argsort(key, kind="stable")
            rank = self._ranks(order, key[order][1:] != key[order][:-1])
            width *= 2
        self.place = place
        self.minima = self._minima(self._neighbours(begin[order], levels, n))

    @staticmethod
    def _ranks(order: np.ndarray, differs: np.ndarray) -> np.ndarray:
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], differs]))
        return rank

    def _by_span(self, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order and rank of the suffixes by their first :data:`SPAN` symbols, several of which fill a number."""
        bits = int(self.symbols.max(initial=1)).bit_length()
        each = 62 // bits
        keys = []
        for first in range(0, SPAN, each):
            key = np.zeros(len(begin), np.int64)
            for d in range(first, min(first + each, SPAN)):
                key = key << bits | self.symbols[begin + d]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        differs = np.zeros(len(begin) - 1, bool)
        for key in keys:
            differs |= key[order][1:] != key[order][:-1]
        return order, self._ranks(order, differs)

    def _neighbours(self, suffixes: np.ndarray, levels: list[tuple[int, np.ndarray]], n: int) -> np.ndarray:
        """Length of the common prefix of each sorted suffix and the next one."""
        a, b = suffixes[:-1].copy(), suffixes[1:].copy()
        for width, place in reversed(levels):
            same = (np.maximum(a, b) <= n) & (place[np.minimum(a, n)] == place[np.minimum(b, n)])
            a[same] += width
            b[same] += width
        live = np.arange(len(a))
        for _ in range(SPAN):
            live = live[self.symbols[a[live]] == self.symbols[b[live]]]
            a[live] += 1
            b[live] += 1
        return a - suffixes[:-1]

    @staticmethod
    def _minima(common: np.ndarray) -> list[np.ndarray]:
        """Smallest value of every range whose length is a power of two."""
        table, width = [common.astype(np.int32)], 1
        while 2 * width <= len(common):
            table.append(np.minimum(table[-1][:-width], table[-1][width:]))
            width *= 2
        return table

    def length(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``i`` and ``j`` have in common; the two are never the same."""
        steps, out = _STEPS[i % SPAN, j % SPAN], np.zeros(len(i), np.int64)
        live, met = np.arange(len(i)), []
        for d in range(SPAN):
            here = steps[live] == d
            met.append(live[here])
            live = live[~here]
            live = live[self.symbols[i[live] + d] == self.symbols[j[live] + d]]
            out[live] = d + 1
        met = np.concatenate(met)
        a, b = self.place[i[met] + steps[met]] - 1, self.place[j[met] + steps[met]] - 1
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            own = level == k
            row, to = self.minima[k], high[own] - (1 << int(k))
            out[met[own]] += np.minimum(row[low[own]], row[to])
        return out


def _grid(size: np.ndarray, least: int, times: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, word (in its text) and period of every question, some at a time."""
    periods = np.where(size >= least, size // times, 0)
    text = np.repeat(np.arange(len(size)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = np.maximum(least - period, (times - 1) * period)
    number = (size[text] - period - 1) // step + 1
    done = np.concatenate([[0], np.cumsum(number)])
    begin = 0
    while begin < len(text):
        end = max(begin + 1, int(np.searchsorted(done, done[begin] + GRID_WORDS, "right")) - 1)
        of = np.repeat(np.arange(begin, end), number[begin:end])
        yield text[of], (np.arange(len(of)) - (done[of] - done[begin])) * step[of], period[of]
        begin = end


def find_runs(symbols: np.ndarray, first: np.ndarray, least: int, times: int) -> tuple[np.ndarray, ...]:
    """Text, start, length and period of every run, in this order.

    ``symbols`` are numbers from 0; those of text ``i`` begin at ``first[i]``,
    and no two texts share one. A run is at least ``least`` symbols and
    ``times`` periods long, its period is the smallest it has, and no symbol
    beside it goes on with that period.
    """
    n, found = len(symbols), [np.zeros((4, 0), np.int64)]
    size = np.diff(first)
    if (size >= least).any():
        ahead, back = CommonPrefixes(symbols), CommonPrefixes(symbols[::-1])
        for text, word, period in _grid(size, least, times):
            i = first[text] + word
            same = np.flatnonzero(symbols[i] == symbols[i + period])
            text, period, i = text[same], period[same], i[same]
            before = back.length(n - i, n - i - period)
            equal = before + ahead.length(i, i + period)
            long = equal >= np.maximum(least - period, (times - 1) * period)
            found.append(np.stack([text, i - before - first[text], equal + period, period])[:, long])
    text, start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, length, start, text))
    text, start, length, period = (x[order] for x in (text, start, length, period))
    # The same stretch with a multiple of its period comes after it.
    new = np.ones(len(text), bool)
    new[1:] = (np.diff(text) != 0) | (np.diff(start) != 0) | (np.diff(length) != 0)
    text, start, length, period = (x[new] for x in (text, start, length, period))
    order = np.lexsort((period, start, text))
    return tuple(x[order] for x in (text, start, length, period))


def _without(data: np.ndarray, at: np.ndarray, begin: np.ndarray, end: np.ndarray, first: np.ndarray, dropped: np.ndarray) -> pa.Array:
    """The words of each text that are not dropped, joined by one space."""
    kept = np.flatnonzero(~dropped)
    text = np.searchsorted(first, kept, "right") - 1
    more = np.zeros(len(kept), bool)
    more[:-1] = text[1:] == text[:-1]
    change = np.zeros(len(data) + 2, np.int8)
    change[begin[kept]] += 1
    # The white space after a word becomes the space before the next one.
    np.subtract.at(change, end[kept] + more, 1)
    chosen = np.cumsum(change[:-2], dtype=np.int8) > 0
    out = data.copy()
    out[end[kept][more]] = 0x20
    ends = np.concatenate([[0], np.cumsum(chosen)])[at].astype(np.int32)
    return pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(ends), pa.py_buffer(out[chosen]))


def collapse_runs(docs: DataFrame, least: int = 24, times: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, runs, collapsed)`` for each row of ``docs``.

    ``runs`` holds ``start``, ``length`` and ``period`` in words, by start, then
    period, of every stretch of at least ``least`` words that repeats its
    period ``times`` times or more. ``collapsed`` is the text with the first
    period of each run alone, its words joined by one space. ``times`` is 2 at
    least. Words are runs of characters other than space and the controls
    09-0D, and compared exactly.

    Null and empty texts have no runs and collapse to an empty text. Repeated
    rows and null ids are kept as they are. Other columns are not read. An
    empty table gives an empty table.
    """

    def work(texts: pa.Array) -> list[pa.Array]:
        data, at = raw(texts)
        begin, end, first = word_spans(data, at)
        of = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first))
        own = range_hash(prefix_sums(data), begin, end) ^ scramble(of + np.uint64(1))
        symbols = np.unique(own, return_inverse=True)[1]
        text, start, length, period = find_runs(symbols, first, least, times)
        change = np.zeros(len(begin) + 1, np.int64)
        np.add.at(change, first[text] + start + period, 1)
        np.add.at(change, first[text] + start + length, -1)
        collapsed = _without(data, at, begin, end, first, np.cumsum(change)[:-1] > 0)
        runs = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"])
        ends = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), runs), collapsed]

    added = "runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return map_texts(docs, {"doc_id": F.col(id_column)}, F.col(text_column), added, work)
