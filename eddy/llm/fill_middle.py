"""Training examples in which a model fills in the middle of a text.

A text is cut into units: a word with the white space before it, and white
space at the end as a unit of its own. Units are never stored. One bit for each
byte tells whether a unit ends there; the bits of eight bytes are worked out at
once by arithmetic on one 64-bit number. Running counts of these bits give the
number of units, and a search in them, then in a single number, finds the byte
after the k-th unit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddy.llm.texts import pieces, raw

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKS = "<[PSM]>"

_EACH = np.uint64(0x0101010101010101)
_TOP = np.uint64(0x8080808080808080)
_ONE, _THREE, _SEVEN, _EIGHT = (np.uint64(n) for n in (1, 3, 7, 8))


def _white_space(numbers: np.ndarray) -> np.ndarray:
    """The top bit of each byte that is a space or one of the controls 09-0D.

    Without their top bits, bytes can be added to at most 7F and never carry
    into the next one; a sum reaches the top bit where the byte is large enough.
    """
    low = numbers & ~_TOP
    control = (low + _EACH * np.uint64(0x80 - 0x09)) & ~(low + _EACH * np.uint64(0x80 - 0x0E))
    space = ~((low ^ _EACH * np.uint64(0x20)) + ~_TOP)
    return (control | space) & ~numbers & _TOP


class UnitEnds:
    """Where units end in some texts whose bytes follow each other; text ``i`` begins at byte ``at[i]``."""

    def __init__(self, data: np.ndarray, at: np.ndarray):
        padded = np.full((len(data) // 8 + 2) * 8, 0x20, np.uint8)
        padded[: len(data)] = data
        white = _white_space(padded.view("<u8"))
        # A unit ends where white space follows something else, and at the end of every text.
        self.bits = ~white[:-1] & (white[:-1] >> _EIGHT | white[1:] << np.uint64(56)) & _TOP
        last = at[1:][np.diff(at) > 0] - 1
        np.bitwise_or.at(self.bits, last >> 3, np.uint64(0x80) << (last.astype(np.uint64) & _SEVEN) * _EIGHT)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)])

    def count(self, byte: np.ndarray) -> np.ndarray:
        """Number of ends before each of the given bytes."""
        below = (_ONE << (byte.astype(np.uint64) & _SEVEN) * _EIGHT) - _ONE
        return self.before[byte >> 3] + np.bitwise_count(self.bits[byte >> 3] & below)

    def find(self, k: np.ndarray) -> np.ndarray:
        """The byte after the ``k``-th end, counted from 1 over all texts."""
        number = np.searchsorted(self.before, k, "left") - 1
        bits, rest = self.bits[number], k - self.before[number]
        for passed in range(1, 8):
            bits = np.where(rest > passed, bits & (bits - _ONE), bits)
        place = np.bitwise_count((bits & (~bits + _ONE)) - _ONE) >> 3
        return number * 8 + place + 1


def cut_places(texts: pa.Array, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of units of each text, and the bytes at which its middle begins and ends.

    Of ``n`` units the prefix takes the smaller of ``one % (n + 1)`` and
    ``other % (n + 1)``; the middle goes on up to the larger.
    """
    data, at = raw(texts)
    ends = UnitEnds(data, at)
    before = ends.count(at)
    units = np.diff(before)
    places = []
    for k in np.sort([one % (units + 1), other % (units + 1)], axis=0):
        place = at[:-1].copy()
        place[k > 0] = ends.find((before[:-1] + k)[k > 0])
        places.append(place - at[:-1])
    return units, *places


_CUT = T.StructType().add("units", T.LongType()).add("begin", T.IntegerType()).add("end", T.IntegerType())


@F.arrow_udf(_CUT)
def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    parts = [
        cut_places(texts.slice(a, b - a), one.slice(a, b - a).to_numpy(), other.slice(a, b - a).to_numpy()) for a, b in pieces(texts)
    ]
    units, begin, end = (np.concatenate([part[i] for part in parts]) if parts else np.zeros(0, np.int64) for i in range(3))
    return pa.StructArray.from_arrays([pa.array(units, pa.int64()), pa.array(begin, pa.int32()), pa.array(end, pa.int32())], ["units", "begin", "end"])


def fill_in_middle(
    docs: DataFrame, *, seed: int = 42, share: int = 50, suffix_first: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(doc_id, units, form, prefix, middle, output)`` for each row of ``docs``.

    ``share`` percent of the texts are rearranged. Of these ``suffix_first``
    percent get the form ``spm`` (suffix, prefix, middle), the others ``psm``
    (prefix, suffix, middle); :func:`restore` undoes both. All others are
    ``plain``: their output is the text itself, ``prefix`` and ``middle`` are
    null. Empty texts and those that hold one of the marks are always plain.

    Which form a text gets and where it is cut follows from ``seed`` and the
    id, so that reruns agree and rows with equal ids are cut alike. Null texts
    are empty; null is an id like any other. Other columns are not read. An
    empty table gives an empty table.
    """
    drawn = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(id_column).cast("string")), 256)
    number = lambda i: F.conv(F.substring(drawn, 1 + 8 * i, 8), 16, 10).cast("long")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), *[number(i).alias(f"draw_{i}") for i in range(4)])
    plain = (F.col("text") == "") | F.col("text").rlike(_MARKS) | (F.col("draw_2") % 100 >= share)
    form = F.when(plain, "plain").when(F.col("draw_3") % 100 < suffix_first, "spm").otherwise("psm")
    rows = rows.withColumn("form", form).withColumn("cut", _cuts("text", "draw_0", "draw_1"))

    content, begin, end = F.col("text").cast("binary"), F.col("cut.begin"), F.col("cut.end")
    part = lambda start, length: F.when(F.col("form") != "plain", F.substring(content, start, length).cast("string"))
    rows = rows.select(
        "doc_id", "text", "form", F.col("cut.units").alias("units"), part(F.lit(1), begin).alias("prefix"),
        part(begin + 1, end - begin).alias("middle"), part(end + 1, F.octet_length("text") - end).alias("suffix"),
    )
    marked = lambda *parts: F.concat(*[x for mark, name in parts for x in (F.lit(mark), F.col(name))])
    output = (
        F.when(F.col("form") == "psm", marked((PREFIX, "prefix"), (SUFFIX, "suffix"), (MIDDLE, "middle")))
        .when(F.col("form") == "spm", marked((SUFFIX, "suffix"), (PREFIX, "prefix"), (MIDDLE, "middle")))
        .otherwise(F.col("text"))
    )
    return rows.select("doc_id", "units", "form", "prefix", "middle", output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text from which :func:`fill_in_middle` made an output."""
    part = F.split(output, _MARKS, -1)
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)
