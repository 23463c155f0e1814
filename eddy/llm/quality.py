"""A text quality classifier: naive Bayes support vectors.

Texts become indicators of n-grams: of their words, and of the shapes of their
words (which kinds of characters follow each other, and whether a word repeats
the one before). Each indicator is scaled by the log-count ratio of its n-gram
between the classes; a linear model with hinge loss is fitted on the scaled
indicators by dual coordinate descent. A logistic curve over its margins gives
scores from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.labelled import draw_labelled
from eddy.llm.texts import IS_SPACE, LOWER, map_texts, pieces, prefix_sums, range_hash, raw, scramble, sorted_distinct, word_spans

#: Number of n-gram buckets, as a power of two.
BUCKET_BITS = 18
#: Labelled rows that a model is fitted on at most.
TRAIN_ROWS = 8_000

_KIND = np.arange(256, dtype=np.uint8)
_KIND[ord("a") : ord("z") + 1] = ord("a")
_KIND[ord("A") : ord("Z") + 1] = ord("A")
_KIND[ord("0") : ord("9") + 1] = ord("0")
_KIND[128:] = ord("a")


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the distinct n-grams of each text, and the text of each, ordered by text."""
    data, at = raw(texts)
    begin, end, first = word_spans(data, at)
    of = np.repeat(np.arange(len(texts)), np.diff(first))
    word = range_hash(prefix_sums(LOWER[data]), begin, end)
    kinds = _KIND[data]
    change = np.ones(len(data), bool)
    change[1:] = kinds[1:] != kinds[:-1]
    change[begin] = True
    change &= ~IS_SPACE[data]
    number = np.concatenate([[0], np.cumsum(change)])
    shape = range_hash(prefix_sums(kinds[change]), number[begin], number[end])
    shape[1:][(word[1:] == word[:-1]) & (of[1:] == of[:-1])] = 1
    found, texts_of = [], []
    for salt, hashes, widths in ((1, word, (1, 2)), (2, shape, (1, 2, 3))):
        for width in widths:
            n = max(0, len(hashes) - width + 1)
            gram = np.full(n, salt * 8 + width, np.uint64)
            for k in range(width):
                gram = scramble(gram * np.uint64(3) + hashes[k : k + n])
            inside = of[:n] == of[width - 1 :][:n]
            found.append(gram[inside] >> np.uint64(64 - BUCKET_BITS))
            texts_of.append(of[:n][inside])
    keys = sorted_distinct((np.concatenate(texts_of).astype(np.int64) << BUCKET_BITS) | np.concatenate(found).astype(np.int64))
    return keys & ((1 << BUCKET_BITS) - 1), keys >> BUCKET_BITS


def ngram_lists(texts: pa.Array) -> pa.Array:
    """The buckets of :func:`ngrams` as a list for each text."""
    bucket, of = ngrams(texts)
    ends = np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(bucket.astype(np.int32)))


def log_count_ratios(rows: list[np.ndarray], positive: np.ndarray, smooth: float = 1.0) -> np.ndarray:
    """How much likelier each n-gram is in texts of label 1, as a logarithm; 0 for n-grams not seen. A row has none twice."""
    counts = np.full((2, 1 << BUCKET_BITS), smooth)
    for own, good in zip(rows, positive, strict=True):
        counts[int(good), own] += 1
    bad, good = counts
    return np.log((good / good.sum()) / (bad / bad.sum())) * (good + bad > 2 * smooth)


def hinge_fit(rows: list[tuple[np.ndarray, np.ndarray]], sign: np.ndarray, width: int, cost: float, epochs: int) -> np.ndarray:
    """Weights of a linear model with hinge loss, by dual coordinate descent (Hsieh and others, 2008)."""
    weights, dual, order = np.zeros(width), np.zeros(len(rows)), np.random.default_rng(0)
    square = np.array([values @ values for _, values in rows])
    for _ in range(epochs):
        moved = 0.0
        for i in order.permutation(len(rows)):
            if not square[i]:
                continue
            at, values = rows[i]
            gradient = sign[i] * (weights[at] @ values) - 1
            new = min(max(dual[i] - gradient / square[i], 0.0), cost)
            if new != dual[i]:
                weights[at] += (new - dual[i]) * sign[i] * values
                moved = max(moved, abs(new - dual[i]))
                dual[i] = new
        if moved < 1e-3 * cost:
            break
    return weights


def logistic_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits the labels best, by Newton steps."""
    x, at = np.stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), x @ (p - labels) + 1e-3 * at)
        at = at - step
        if abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


@dataclass(frozen=True)
class QualityModel:
    """Weights per n-gram bucket, and the curve from margins to scores."""

    weights: np.ndarray
    slope: float
    offset: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        bucket, of = ngrams(texts)
        count = np.bincount(of, minlength=len(texts))
        return np.bincount(of, self.weights[bucket], len(texts)) / np.sqrt(np.maximum(count, 1))

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.offset, -30, 30)))


def fit_quality(sample: pa.Table, cost: float = 1.0, epochs: int = 20) -> QualityModel:
    """A model from the columns ``ngrams`` (lists of buckets) and ``label`` (0 or 1).

    With no rows, or rows of one label only, every text gets the same score:
    the smoothed share of label 1.
    """
    labels = sample["label"].to_numpy()
    width, positive = 1 << BUCKET_BITS, labels == 1
    if positive.all() or not positive.any():
        share = (positive.sum() + 1) / (len(labels) + 2)
        return QualityModel(np.zeros(width, np.float32), 1.0, float(np.log(share / (1 - share))))
    # Text by text, since arrays over all n-grams would take much memory.
    buckets = [own.values.to_numpy() for own in sample["ngrams"]]
    ratios = log_count_ratios(buckets, positive)
    rows = [(own, (ratios[own] / np.sqrt(max(len(own), 1))).astype(np.float32)) for own in buckets]
    weights = hinge_fit(rows, np.where(positive, 1.0, -1.0), width, cost, epochs)
    # Margins of rows that the fit did not use tell the curve; the final weights come from all rows.
    apart = np.arange(len(rows)) % 4 == 0
    trial = hinge_fit([r for r, a in zip(rows, apart, strict=True) if not a], np.where(positive[~apart], 1.0, -1.0), width, cost, epochs)
    margins = np.array([trial[at] @ x for (at, x), a in zip(rows, apart, strict=True) if a])
    slope, offset = logistic_curve(margins, positive[apart].astype(float)) if len(margins) > 20 else (2.0, 0.0)
    return QualityModel((weights * ratios).astype(np.float32), slope, offset)


def train_quality(docs: DataFrame, labels: DataFrame, target: str = "quality", most: int = TRAIN_ROWS) -> QualityModel:
    """A model fitted on at most ``most`` rows of ``labels``.

    Tasks turn the drawn texts into n-grams, and one task fits the model on
    them; only the model reaches the driver.
    """
    drawn = draw_labelled(docs, labels, target, most)
    keep = {"_id": F.col("_id"), "label": F.col("label")}
    made = map_texts(drawn, keep, F.col("text"), "ngrams array<int>", lambda texts: [ngram_lists(texts)])
    sample = made.orderBy(F.xxhash64("_id"), "_id", "ngrams").select("label", "ngrams").limit(most)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := list(batches):
            model = fit_quality(pa.Table.from_batches(rows))
            yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "slope": [model.slope], "offset": [model.offset]})

    fitted = sample.coalesce(1).mapInArrow(fit, "weights binary, slope double, offset double").first()
    if fitted is None:
        return fit_quality(pa.table({"label": pa.array([], pa.int32()), "ngrams": pa.array([], pa.list_(pa.int32()))}))
    return QualityModel(np.frombuffer(fitted["weights"], np.float32), fitted["slope"], fitted["offset"])


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, score)`` for each row: how likely its text has label 1.

    Only the text decides. Null and empty texts get the score of a text without
    n-grams; repeated rows and null ids are scored as any other; other columns
    are not read. An empty table gives an empty table.
    """
    work = lambda texts: [pa.array(model.scores(texts).astype(np.float64))]
    return map_texts(docs, {"doc_id": F.col(id_column)}, F.col(text_column), "score double", work)


def drop_poor(docs: DataFrame, model: QualityModel, least: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns.

    Null and empty texts have the score of a text without n-grams; repeated
    rows stay or go together; an empty table gives an empty table.
    """
    place = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place)
            for begin, end in pieces(texts):
                good = model.scores(texts.slice(begin, end - begin)) >= least
                yield batch.slice(begin, end - begin).filter(pa.array(good))

    return docs.mapInArrow(run, docs.schema)
