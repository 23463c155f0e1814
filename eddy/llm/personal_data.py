"""Finding personal data with a semi-Markov conditional random field.

Strict patterns give spans that always stand. Around digits and ``@`` signs a
text is cut into atoms, and every short run of atoms that could be personal
data is a candidate segment. Features of the whole segment (its digits, its
parts, its check digit, what touches it) give a score for each type. A dynamic
program over segments of bounded length chooses boundaries and types of all
spans together; it adds what the strict patterns miss.

The weights maximise the likelihood of the spans of the strict patterns in a
bounded sample, so no annotated data is needed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.labelled import draw_labelled, labelled_sample
from eddy.llm.secret_scan import SPANS, span_lists
from eddy.llm.texts import map_texts, raw

KINDS = ("email", "ip", "card", "phone")
#: Texts from which the weights are learned at most.
TRAIN_ROWS = 1_200
#: Texts among which those to learn from are chosen.
DRAWN_ROWS = 12_000
#: Atoms in a segment at most.
MOST_ATOMS = 16
#: How much likelier than no span an added one must be, as a logarithm.
MARGIN = 2.0

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits that begins no address is passed over at once, which keeps long runs linear.
_IP = re.compile(r"([0-9]++)(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ATOM = re.compile(r"[A-Za-z]+|[0-9]+|[^\sA-Za-z0-9]")
_CUES = {"phone": 0, "tel": 0, "call": 0, "mobile": 0, "fax": 0, "mail": 1, "email": 1, "contact": 1, "card": 2, "visa": 2, "iban": 2, "ip": 3, "host": 3, "server": 3}

#: What a text with a kind of personal data holds at least.
_TRACES = {"email": "@[A-Za-z0-9-]+[.]", "ip": "[0-9][.][0-9]+[.][0-9]+[.][0-9]", "card": "[0-9]([ -]?[0-9]){15}", "phone": "[+][0-9]"}

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[Span]:
    """Addresses, leftmost and without overlap: each ``@`` with all that may stand before it."""
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in _LOCAL:
            begin -= 1
        found = _DOMAIN.match(text, at + 1) if begin < at else None
        if found:
            done = found.end()
            yield "email", begin, done
        at = text.find("@", max(at + 1, done))


def strict_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, by kind, then start."""
    out = list(emails(text))
    out += [("ip", *m.span()) for m in _IP.finditer(text) if m[2] and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups())]
    for m in _CARD.finditer(text):
        if 16 <= len(number := digits_of(m[0])) <= 19 and luhn(number):
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return out


class Atoms:
    """The atoms of a stretch of text, with running counts from which segments are judged."""

    def __init__(self, text: str, begin: int, end: int):
        self.text, found = text, list(_ATOM.finditer(text, begin, end))
        self.start, self.end = [m.start() for m in found], [m.end() for m in found]
        self.digits, self.ats, self.dots = [0], [0], [0]
        for m in found:
            c = m[0]
            self.digits.append(self.digits[-1] + (len(c) if "0" <= c[0] <= "9" else 0))
            self.ats.append(self.ats[-1] + (c == "@" or c.lower() == "at"))
            self.dots.append(self.dots[-1] + (c == "." or c.lower() == "dot"))

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Runs of atoms that could be personal data: with enough digits, or with an ``@`` and a dot, on one line."""
        for i in range(len(self.start)):
            if self.text[self.start[i]] not in "+(" and not self.text[self.start[i]].isalnum():
                continue
            for j in range(i + 2, min(i + MOST_ATOMS, len(self.start)) + 1):
                if self.start[j - 1] - self.end[j - 2] > 1:
                    break
                digits, dots = self.digits[j] - self.digits[i], self.dots[j] - self.dots[i]
                at = self.ats[j] - self.ats[i] == 1 and dots > 0
                if self.text[self.end[j - 1] - 1].isalnum() and (digits >= 7 or at or (dots == 3 and digits >= 4)):
                    yield i, j


def features(text: str, begin: int, end: int) -> list[int]:
    """Numbers of the features that hold for the whole segment."""
    own = text[begin:end]
    digits, before, after = digits_of(own), text[begin - 1 : begin], text[end : end + 1]
    letters = any(c.isalpha() for c in own)
    parts = own.split(".")
    cue = re.findall(r"[a-z]+", text[max(0, begin - 16) : begin].lower())[-1:]
    out = [
        0,
        1 + min(len(digits), 20),
        22 + letters,
        24 + (own[0] == "+"),
        26 + (len(parts) == 4 and all(p.isdecimal() and len(p) <= 3 and int(p) <= 255 for p in parts)),
        28 + (16 <= len(digits) <= 19 and luhn(digits)),
        30 + bool(re.fullmatch(r"[^\s@]+@[^\s@]+\.[A-Za-z]{2,}", own)),
        32 + (before.isalnum() or before in tuple("+@.-_")),
        34 + (after.isalnum() or after == "@"),
        36 + min(sum(c.isspace() for c in own), 5),
        42 + (re.fullmatch(r"[0-9 -]+", own) is not None),
        44 + ("@" in own),
        46 + ("(" in own and ")" in own),
    ]
    return [*out, 48 + _CUES[cue[0]]] if cue and cue[0] in _CUES else out


FEATURES = 52


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Ranges of text around digits and ``@`` signs; ranges that would touch are one."""
    begin = end = -1
    for m in re.finditer(r"[0-9@]+|\bat\b", text):
        if m[0] == "at" and " dot " not in text[m.end() : m.end() + 40]:
            continue
        if begin < 0 or m.start() - 40 > end:
            if begin >= 0:
                yield begin, end
            begin = max(0, m.start() - 40)
        end = min(len(text), m.end() + 40)
    if begin >= 0:
        yield begin, end


def covered(size: int, spans: list[Span]) -> np.ndarray:
    """How many characters before each place of a text are in some span."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, [b for _, b, _ in spans], 1)
    np.add.at(change, [e for _, _, e in spans], -1)
    return np.concatenate([[0], np.cumsum(np.cumsum(change[:size]) > 0)])


def lattice(text: str, begin: int, end: int, taken: np.ndarray | None = None) -> tuple[int, list[tuple[int, int, int, int, list[int]]]]:
    """Number of atoms, and the candidates by their end: first and last atom, begin, end and features.

    Candidates with characters that ``taken`` counts as covered are left out.
    """
    atoms = Atoms(text, begin, end)
    found = [(i, j, atoms.start[i], atoms.end[j - 1]) for i, j in atoms.candidates()]
    if taken is not None:
        found = [c for c in found if taken[c[2]] == taken[c[3]]]
    return len(atoms.start), sorted(((*c, features(text, c[2], c[3])) for c in found), key=lambda c: c[1])


def _add(a: float, b: float) -> float:
    top = max(a, b)
    return top + math.log1p(math.exp(min(a, b) - top))


def decode(size: int, segments: list, weights: np.ndarray) -> list[Span]:
    """The best choice of segments without overlap, and their types."""
    best, back, at = [0.0] * (size + 1), [None] * (size + 1), 0
    for j in range(1, size + 1):
        best[j] = best[j - 1]
        while at < len(segments) and segments[at][1] == j:
            i, _, begin, end, held = segments[at]
            score = weights[:, held].sum(axis=1)
            kind = int(score.argmax())
            if best[i] + score[kind] - MARGIN > best[j]:
                best[j], back[j] = best[i] + score[kind] - MARGIN, (i, (KINDS[kind], begin, end))
            at += 1
    out, j = [], size
    while j:
        if back[j]:
            out.append(back[j][1])
            j = back[j][0]
        else:
            j -= 1
    return out[::-1]


def gradient(size: int, segments: list, true: set[Span], weights: np.ndarray, out: np.ndarray) -> None:
    """Adds to ``out`` how the log-likelihood of the true spans changes with each weight."""
    scores = [weights[:, s[4]].sum(axis=1) for s in segments]
    ahead, behind = [0.0] + [-math.inf] * size, [-math.inf] * size + [0.0]
    at = 0
    for j in range(1, size + 1):
        ahead[j] = ahead[j - 1]
        while at < len(segments) and segments[at][1] == j:
            for s in scores[at]:
                ahead[j] = _add(ahead[j], ahead[segments[at][0]] + s)
            at += 1
    starts: dict[int, list[int]] = {}
    for k, s in enumerate(segments):
        starts.setdefault(s[0], []).append(k)
    for i in range(size - 1, -1, -1):
        behind[i] = behind[i + 1]
        for k in starts.get(i, ()):
            for s in scores[k]:
                behind[i] = _add(behind[i], behind[segments[k][1]] + s)
    for (i, j, begin, end, held), score in zip(segments, scores, strict=True):
        for kind, name in enumerate(KINDS):
            share = math.exp(min(ahead[i] + score[kind] + behind[j] - ahead[size], 0.0))
            out[kind, held] += ((name, begin, end) in true) - share


def fit_spans(texts: list[str | None], rounds: int = 25) -> np.ndarray:
    """Weights by type and feature that make the strict spans of the texts likely."""
    made = []
    for text in filter(None, texts):
        true = set(strict_spans(text))
        for begin, end in stretches(text):
            size, segments = lattice(text, begin, end)
            if segments:
                made.append((size, segments, true))
    # Nothing is likely before something is learned.
    weights, square = np.zeros((len(KINDS), FEATURES)), np.full((len(KINDS), FEATURES), 1e-6)
    weights[:, 0] = -4
    for _ in range(rounds if made else 0):
        slope = -0.01 * weights
        for size, segments, true in made:
            gradient(size, segments, true, weights, slope)
        square += slope**2
        weights += 0.7 * slope / np.sqrt(square)
    return weights


def all_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The strict spans, and those together with what the model adds beside them, each by kind, then start."""
    strict = strict_spans(text)
    taken = covered(len(text), strict) if strict else None
    added = []
    for begin, end in stretches(text):
        size, free = lattice(text, begin, end, taken)
        added += decode(size, free, weights) if free else []
    return strict, sorted(strict + added, key=lambda s: (KINDS.index(s[0]), s[1]))


def train_personal_data(docs: DataFrame, most: int = TRAIN_ROWS) -> np.ndarray:
    """Weights learned from at most ``most`` texts of ``docs(doc_id, text)``.

    Each kind has an equal part in them as far as :data:`DRAWN_ROWS` texts
    hold it, and so have texts without any, so that rare kinds are learned too.
    """
    drawn = draw_labelled(docs, docs.select("doc_id", F.lit(1).alias("drawn")), "drawn", DRAWN_ROWS)
    held = F.array_compact(F.array(*[F.when(F.col("text").rlike(trace), kind) for kind, trace in _TRACES.items()]))
    kinds = drawn.select("_id", F.explode_outer(held).alias("kind"))
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("_id"), "_id"))
    first = kinds.select("_id", place.alias("place")).groupBy("_id").agg(F.min("place").alias("place"))
    chosen = first.orderBy("place", F.xxhash64("_id"), "_id").limit(most).select(F.col("_id").alias("doc_id"), F.lit(1).alias("drawn"))
    return fit_spans(labelled_sample(docs, chosen, "drawn", most)["text"].to_pylist())


def find_personal_data(docs: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, strict, spans)`` for each row, with spans ``(kind, start, end)`` in code points, by kind, then start.

    ``strict`` are the spans of the strict patterns, ``spans`` those and what the model adds.
    A null or empty text has no spans; repeated rows and null ids are kept as
    they are; other columns are not read. An empty table gives an empty table.
    """

    def work(texts: pa.Array) -> list[pa.Array]:
        data, at = raw(texts)
        telling = np.concatenate([[0], np.cumsum(((data >= 48) & (data <= 57)) | (data == 64))])
        strict, spans = [[] for _ in range(len(texts))], [[] for _ in range(len(texts))]
        for i in np.flatnonzero(telling[at[1:]] > telling[at[:-1]]):
            strict[i], spans[i] = all_spans(texts[int(i)].as_py(), weights)
        return [span_lists(strict), span_lists(spans)]

    return map_texts(docs, {"doc_id": F.col(id_column)}, F.col(text_column), f"strict {SPANS}, spans {SPANS}", work)
