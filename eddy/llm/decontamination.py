"""Finding benchmark questions in documents, also when their details were changed.

Words are lower-cased without punctuation. Windows of words are joined by hash
with the windows of the benchmark, once as they are and once for each set of
:data:`TEMPLATES`, where numbers, units of measure and names become typed
placeholders. So a copy is found in any case of letters, and a changed question
wherever its names stand. Slots must be filled consistently: inside a window,
equal contents of slots by equal ones and different by different ones; over all
windows of one occurrence of the question, equal contents by equal ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.texts import LOWER, map_texts, prefix_sums, range_hash, raw, word_spans

#: Words in a window; a shorter question is one window.
WINDOW = 13
#: Least number of words beside the placeholders of a window; with fewer, only its own words count.
LEAST_PLAIN = 6
#: A question with fewer words is found only where it is a whole sentence or line.
LEAST_INSIDE = 5
#: Size in bits of the filter through which windows pass before the join; fixed, so that it can be sent to all tasks.
FILTER_BITS = 23

UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml l s ms min h kb mb gb tb hz khz mhz w kw v a k c f % "
    "meter meters metre metres kilometer kilometers mile miles foot feet inch inches gram grams kilogram kilograms pound pounds "
    "liter liters litre litres second seconds minute minutes hour hours day days week weeks month months year years "
    "dollar dollars euro euros cent cents percent degrees"
).split()

_PLAIN, _NUMBER, _NAME, _UNIT, _OPENER = 0, 1, 2, 3, 4
#: Kinds of words that become placeholders, from none to all; each set holds those before it.
TEMPLATES = ((), (_NUMBER, _UNIT), (_NUMBER, _UNIT, _NAME), (_NUMBER, _UNIT, _NAME, _OPENER))
#: What stands for a word of each kind. A name at the beginning of a sentence may stand inside one elsewhere.
_PLACEHOLDER = np.array([0, 1, 2, 3, 2], np.uint64)
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LETTER = np.zeros(256, bool)
_LETTER[128:] = _LETTER[65:91] = _LETTER[97:123] = True
_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?:"]] = True


def lower_case(data: np.ndarray) -> np.ndarray:
    """Lower case of the letters A-Z and of accented Latin letters (U+00C0 to U+00DE)."""
    out = LOWER[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    out[accented] += 0x20
    return out


def _word_hashes(parts: list[str]) -> np.ndarray:
    data, at = raw(pa.array(parts))
    return np.sort(range_hash(prefix_sums(data), at[:-1], at[1:]))


_UNIT_HASHES = _word_hashes(UNITS)


def typed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and kind of each word, whether it begins a sentence or line, and the first word of each text.

    A number is a word whose first letter or digit is a digit. A name is a word
    of two letters or more that begins with a capital and is not all in
    capitals; at the beginning of a sentence or text it is an opener, which may
    be a name or not. A unit is one of :data:`UNITS` after a number. Words of
    punctuation only are left out.
    """
    data, at = raw(texts)
    begin, end, first = word_spans(data, at)
    sound = _LETTER[data] | _DIGIT[data]
    number = np.concatenate([[0], np.cumsum(sound)])
    spoken = number[begin] < number[end]
    closes = _ENDS[data[end - 1]] if len(end) else np.zeros(0, bool)
    opens = np.ones(len(begin), bool)
    opens[1:] = closes[:-1]
    opens[first[first < len(begin)]] = True
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    sentence = np.cumsum(opens)[spoken] + lines[begin[spoken]]
    begin, end, opens = begin[spoken], end[spoken], opens[spoken]
    first = np.concatenate([[0], np.cumsum(spoken)])[first]
    kept, places = lower_case(data)[sound], np.flatnonzero(sound)
    a, b = number[begin], number[end]
    own = range_hash(prefix_sums(kept), a, b)
    head, second = data[places[a]], data[places[np.minimum(a + 1, b - 1)]]
    kind = np.where(_DIGIT[head], _NUMBER, _PLAIN)
    named = _UPPER[head] & (b - a > 1) & ~_UPPER[second]
    kind[named] = np.where(opens[named], _OPENER, _NAME)
    unit = np.isin(own, _UNIT_HASHES)
    after = np.zeros(len(kind), bool)
    after[1:] = kind[:-1] == _NUMBER
    after[first[first < len(kind)]] = False
    kind[unit & after] = _UNIT
    return own, kind, np.diff(sentence, prepend=-1) > 0, first


def windows(texts: pa.Array, widths: list[int], whole: bool, bits: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Text, place there, hash, width, hash of the own words, and slots of each window in each template.

    Slots are the words behind placeholders. With ``whole``, widths but the
    last are only for texts of just so many words; without it, those below
    :data:`LEAST_INSIDE` are only for whole sentences or lines. Windows whose
    hash is not in the filter ``bits`` are left out.
    """
    own, kind, begins_sentence, first = typed_words(texts)
    begins_sentence = np.append(begins_sentence, True)
    length = np.diff(first)
    of = np.repeat(np.arange(len(texts)), length)
    plain = prefix_sums(own)
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64), [])]
    begins = []
    for width in widths:
        n = max(0, len(own) - width + 1)
        inside = of[:n] == of[width - 1 :][:n]
        if whole and width != widths[-1]:
            inside &= length[of[:n]] == width
        if not whole and width < LEAST_INSIDE:
            inside &= begins_sentence[:n] & begins_sentence[width:][:n]
        begins.append(np.flatnonzero(inside))
    before = np.zeros(len(own) + 1, np.int64)
    for kinds in TEMPLATES:
        slot = np.isin(np.arange(len(_PLACEHOLDER)), kinds)[kind]
        slots = np.concatenate([[0], np.cumsum(slot)])
        sums = prefix_sums(np.where(slot, _PLACEHOLDER[kind], own)) if kinds else plain
        for width, at in zip(widths, begins, strict=True):
            if kinds:  # the same as in the template before where no slot is added
                filled = slots[at + width] - slots[at]
                at = at[(filled > before[at + width] - before[at]) & (width - filled >= LEAST_PLAIN)]
            found = range_hash(sums, at, at + width)
            if bits is not None:
                place = (found >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                passed = (bits[place >> 3] >> (place & 7) & 1).astype(bool)
                at, found = at[passed], found[passed]
            behind = [own[i : i + width][slot[i : i + width]].view(np.int64).tolist() for i in at.tolist()]
            out.append((of[at], at - first[of[at]], found, np.full(len(at), width), range_hash(plain, at, at + width), behind))
        before = slots
    text, place, found, width, words, behind = zip(*out, strict=True)
    return *map(np.concatenate, (text, place, found, width, words)), [x for part in behind for x in part]


def _rows(widths: list[int], bits: np.ndarray | None = None):
    """``(place, hash, width, words, slots)`` for each window of questions, or for those of documents that pass the filter."""

    def work(texts: pa.Array) -> list[pa.Array]:
        of, place, found, width, words, slots = windows(texts, widths, bits is None, bits)
        order = np.argsort(of, kind="stable")
        columns = [pa.array(place), pa.array(found.view(np.int64)), pa.array(width.astype(np.int32)), pa.array(words.view(np.int64)), pa.array(slots, pa.list_(pa.int64()))]
        rows = pa.StructArray.from_arrays([c.take(pa.array(order)) for c in columns], ["place", "hash", "width", "words", "slots"])
        ends = np.searchsorted(of[order], np.arange(len(texts) + 1)).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), rows)]

    return work


def consistent(windows: list[dict]) -> list[int]:
    """The ``words`` of those windows of one occurrence of a question that count.

    A window counts if it fills its slots one to one. If the windows together
    fill equal slots differently, only those without slots count.
    """
    good = [w for w in windows if len(set(zip(w["asked"], w["filled"], strict=True))) == len(set(w["asked"])) == len(set(w["filled"]))]
    pairs = {pair for w in good for pair in zip(w["asked"], w["filled"], strict=True)}
    alike = len(pairs) == len({asked for asked, _ in pairs})
    return [w["words"] for w in good if alike or not w["asked"]]


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = pa.array([consistent(w) for w in batch.column("windows").to_pylist()], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], words], ["doc_id", "text_hash", "item_id", "words"])


def _filter_of(items: DataFrame) -> tuple[np.ndarray, list[int]]:
    """A bit for each hash prefix that occurs in ``items``, at most 2^(FILTER_BITS - 3) bytes, and the widths of windows there."""
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    by_byte = items.groupBy(F.shiftright(place, 3).alias("byte")).agg(
        F.bit_or(F.pow(F.lit(2), place % 8).cast("int")).alias("bits"), F.collect_set("width").alias("widths")
    )
    found, bits = by_byte.toArrow(), np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    bits[found["byte"].to_numpy()] = found["bits"].to_numpy()
    return bits, pc.unique(pc.list_flatten(found["widths"])).sort().to_pylist()


def find_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """``(doc_id, text_hash, item_id, n_windows)`` for each document and benchmark item with a window in common.

    ``n_windows`` counts the item's different windows found. An item with fewer
    than ``width`` words is one window; with fewer than :data:`LEAST_INSIDE`, it
    is found only where it is a whole sentence or line. Null and empty texts have no windows. Repeated rows are reported once. Null ids are reported as
    null. Other columns are not read. An empty table on either side gives an
    empty table.
    """
    shape = "windows array<struct<place:long,hash:long,width:int,words:long,slots:array<long>>>"
    asked = map_texts(benchmark, {"item_id": F.col(item_column)}, F.col("text"), shape, _rows(list(range(1, width + 1))))
    asked = asked.select("item_id", F.explode("windows").alias("w")).select("item_id", "w.*").withColumnRenamed("slots", "asked")
    asked = asked.groupBy("item_id", "hash", "width", "words", "asked").agg(F.min("place").alias("item_place"))
    bits, widths = _filter_of(asked)
    keep = {"doc_id": F.col(id_column), "text_hash": F.xxhash64(F.col(text_column).cast("string"))}
    found = map_texts(docs, keep, F.col(text_column), shape, _rows(widths, bits))
    found = found.select("doc_id", "text_hash", F.explode("windows").alias("w")).select("doc_id", "text_hash", "w.place", "w.hash", F.col("w.slots").alias("filled"))
    item_type = benchmark.schema[item_column].dataType.simpleString()
    doc_type = docs.schema[id_column].dataType.simpleString()
    return (
        found.join(asked, "hash")
        # Windows of one occurrence lie equally far from their places in the question.
        .groupBy("doc_id", "text_hash", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.collect_set(F.struct("words", "asked", "filled")).alias("windows"))
        .select("doc_id", "text_hash", "item_id", "windows")
        .mapInArrow(_judged, f"doc_id {doc_type}, text_hash long, item_id {item_type}, words array<long>")
        .withColumn("words", F.explode("words"))
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(F.count_distinct("words").alias("n_windows"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that share no window with the benchmark, with all their columns.

    Rows with a null or empty text stay, and so does every row if the benchmark
    is empty. Repeated rows stay or go together.
    """
    found = find_contaminated(docs, benchmark, width, id_column, text_column)
    found = found.select("doc_id", "text_hash").distinct().alias("found")
    text_hash = F.xxhash64(F.col(f"docs.{text_column}").cast("string"))
    same = F.col(f"docs.{id_column}").eqNullSafe(F.col("found.doc_id")) & (text_hash == F.col("found.text_hash"))
    return docs.alias("docs").join(found, same, "left_anti")
