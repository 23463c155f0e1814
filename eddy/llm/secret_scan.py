"""Finding secrets with a trigram inverted index.

Each rule is a regular expression. From its parse tree comes a Boolean query
over the three-byte strings that every match must hold. The texts of a batch
are indexed once: for each trigram that some query names, a posting bitmap of
the texts that hold it. Intersecting and joining postings leaves candidates,
on which the expression itself decides. A rule without mandatory trigrams
scans every text.

An index covers one batch and lives in its task, so nothing is shuffled and a
lost executor costs only its own batches.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from re import _constants as node
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.texts import LOWER, map_texts, raw

#: Most alternative strings that are followed through one expression.
MOST_STRINGS = 64

SPANS = "array<struct<kind:string,start:int,end:int>>"
SPAN_TYPE = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost and without overlap; ``keep`` may drop some.

    If the pattern has a group ``secret``, that group is the span, else the whole match is.
    """

    kind: str
    pattern: re.Pattern
    keep: Callable[[re.Match], bool] = bool

    def spans(self, text: str) -> list[tuple[int, int]]:
        group = "secret" if "secret" in self.pattern.groupindex else 0
        return [m.span(group) for m in self.pattern.finditer(text) if self.keep(m)]


def rule(kind: str, pattern: str, keep: Callable[[re.Match], bool] = bool, flags: int = 0) -> Rule:
    return Rule(kind, re.compile(pattern, re.ASCII | flags), keep)


#: Credentials assigned to a name, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 8,
        re.IGNORECASE,
    ),
    rule("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    rule("hex", r"[0-9a-f]{32,}"),
)
#: Public formats of keys and tokens that the base rules do not cover. Where a secret may begin anywhere in a run of
#: characters, only its first possible place in the run is tried, so that long runs take linear time.
FORMAT_RULES = (
    rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    rule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    rule("web_token", r"(?<![A-Za-z0-9_-])(?>[A-Za-z0-9_-]*?(?=eyJ))(?P<secret>eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+)"),
    rule("url_login", r"(?<![a-z0-9+.-])[0-9+.-]*+(?P<secret>[a-z][a-z0-9+.-]*+://[^\s:@/]++:[^\s:@/]++@)"),
)
RULES = BASE_RULES + FORMAT_RULES


def required_strings(pattern: re.Pattern) -> list[set[str]]:
    """Sets of strings, lower-cased; a match holds at least one string of each set."""
    sets: list[set[str]] = []

    def flush(now: set[str]) -> set[str]:
        if min(map(len, now)) >= 3:
            sets.append(now)
        return {""}

    def exact(items) -> set[str] | None:
        """All strings that the items match, if those are few."""
        out = {""}
        for op, arg in items:
            if op is node.LITERAL:
                more = {chr(arg).lower()}
            elif op is node.IN and all(o is node.LITERAL for o, _ in arg):
                more = {chr(a).lower() for _, a in arg}
            elif op is node.SUBPATTERN:
                more = exact(arg[-1])
            elif op is node.BRANCH:
                parts = [exact(x) for x in arg[1]]
                more = None if None in parts else set().union(*parts)
            elif op is node.MAX_REPEAT and arg[:2] == (0, 1):
                more = exact(arg[2])
                more = more and more | {""}
            else:
                more = None
            if more is None or len(out) * len(more) > MOST_STRINGS:
                return None
            out = {a + b for a in out for b in more}
        return out

    def walk(items, now: set[str]) -> set[str]:
        for op, arg in items:
            more = exact([(op, arg)])
            if more is not None and len(now) * len(more) <= MOST_STRINGS:
                now = {a + b for a in now for b in more}
            elif op is node.SUBPATTERN:
                now = walk(arg[-1], now)
            elif op is node.MAX_REPEAT and arg[0] > 0:
                now = flush(walk(arg[2], now))
            else:
                now = flush(now)
        return now

    flush(walk(_parser.parse(pattern.pattern, pattern.flags), {""}))
    return sets


def trigram_query(pattern: re.Pattern) -> list[list[set[bytes]]]:
    """All of: any of: all of these trigrams. An empty query accepts every text."""

    def grams(s: str) -> set[bytes]:
        b = s.encode()
        return {b[i : i + 3] for i in range(len(b) - 2)}

    return [[grams(s) for s in sorted(strings)] for strings in required_strings(pattern)]


class TrigramIndex:
    """Postings, over the texts of one batch, of the trigrams that the queries name."""

    def __init__(self, queries: list[list[list[set[bytes]]]]):
        named = sorted({g for q in queries for any_of in q for grams in any_of for g in grams})
        self.number = {g: i + 1 for i, g in enumerate(named)}
        self.slot = np.zeros(1 << 24, np.uint16)
        for g, i in self.number.items():
            self.slot[int.from_bytes(g, "big")] = i

    def postings(self, texts: pa.Array) -> np.ndarray:
        """A bitmap of texts for each trigram."""
        data, at = raw(texts)
        b = LOWER[data].astype(np.int32)
        slots = self.slot[(b[:-2] << 16) | (b[1:-1] << 8) | b[2:]]
        found = np.flatnonzero(slots)
        bits = np.zeros((len(self.number) + 1, len(texts)), bool)
        bits[slots[found], np.searchsorted(at, found, "right") - 1] = True
        return bits

    def candidates(self, query: list[list[set[bytes]]], bits: np.ndarray) -> np.ndarray:
        out = np.ones(bits.shape[1], bool)
        for any_of in query:
            out &= np.any([np.all([bits[self.number[g]] for g in grams], axis=0) for grams in any_of], axis=0)
        return np.flatnonzero(out)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, spans)`` for each row, with spans ``(kind, start, end)`` in code points.

    Spans are ordered by start, then by the order of ``rules``. A null or empty
    text has no spans; repeated rows and null ids are kept as they are; other
    columns are not read. An empty table gives an empty table.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    made: list[TrigramIndex] = []

    def work(texts: pa.Array) -> list[pa.Array]:
        if not made:
            made.append(TrigramIndex(queries))
        bits = made[0].postings(texts)
        found: dict[int, list] = {}
        plain = texts.to_pylist()
        for order, (r, query) in enumerate(zip(rules, queries, strict=True)):
            for i in made[0].candidates(query, bits):
                for begin, end in r.spans(plain[i] or ""):
                    found.setdefault(int(i), []).append((begin, order, end))
        return [span_lists([[(rules[k].kind, s, e) for s, k, e in sorted(found.get(i, []))] for i in range(len(texts))])]

    return map_texts(docs, {"doc_id": F.col(id_column)}, F.col(text_column), f"spans {SPANS}", work)


def span_lists(spans: list[list[tuple[str, int, int]]]) -> pa.Array:
    """Lists of ``(kind, start, end)`` as an Arrow column."""
    return pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in row] for row in spans], pa.list_(SPAN_TYPE))
