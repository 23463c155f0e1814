"""A toxicity classifier: a small recurrent network over windows of words.

Each word enters with what its own spelling and its character sequences say:
the log ratios of how often texts of either label hold them. A gated recurrent
network reads each window in both directions, attention weighs its states, and
a logistic output scores the window. Windows overlap and cover the whole text;
the text is as toxic as its most toxic window.

The network is trained in numpy on a bounded sample. As labels belong to whole
texts, each epoch trains on the window of each text that scores highest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.labelled import labelled_sample
from eddy.llm.quality import logistic_curve
from eddy.llm.texts import LOWER, map_texts, pieces, prefix_sums, range_hash, raw, sorted_distinct, word_spans

#: Words in a window, and words between the starts of two windows: a passage of up to 21 words stands whole in one.
WINDOW, STRIDE = 24, 4
#: Words between the starts of the windows from which the network learns.
TRAIN_STRIDE = 16
#: Size of the recurrent state in each direction.
HIDDEN = 6
#: Bytes in a character sequence.
CHARS = 4
#: Number of buckets for words and for character sequences, as a power of two.
BUCKET_BITS = 18
#: Labelled rows that a model is fitted on at most.
TRAIN_ROWS = 4_000

_INPUTS = 3


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each word without outer punctuation; first word of each text; buckets of character sequences; first of each word."""
    data, at = raw(texts)
    data = LOWER[data]
    begin, end, first = word_spans(data, at)
    letter = ((data >= 97) & (data <= 122)) | (data >= 128) | ((data >= 48) & (data <= 57))
    seen = np.concatenate([[0], np.cumsum(letter)])
    kept = data[letter]
    sums, begin, end = prefix_sums(kept), seen[begin], seen[end]
    shift = np.uint64(64 - BUCKET_BITS)
    word = range_hash(sums, begin, end) >> shift
    number = np.maximum(end - begin - CHARS + 1, 1)
    chars_first = np.concatenate([[0], np.cumsum(number)])
    start = np.repeat(begin - chars_first[:-1], number) + np.arange(chars_first[-1])
    chars = range_hash(sums, start, np.minimum(start + CHARS, np.repeat(end, number))) >> shift
    return word.astype(np.int64), first, chars.astype(np.int64), chars_first


def log_ratios(counts: np.ndarray, share: float, smooth: float = 4.0) -> np.ndarray:
    """How much more often than usual texts that hold a bucket have label 1; 0 where nothing is known."""
    held = np.log((counts[1] + smooth * share) / (counts[0] + smooth * (1 - share)))
    return (held - np.log(share / (1 - share))).astype(np.float32)


def word_inputs(word: np.ndarray, chars: np.ndarray, chars_first: np.ndarray) -> np.ndarray:
    """Inputs of the network from the ratios of words and character sequences: 3 by number of words."""
    if not len(word):
        return np.zeros((_INPUTS, 0), np.float32)
    most = np.maximum.reduceat(chars, chars_first[:-1])
    mean = np.add.reduceat(chars, chars_first[:-1]) / np.diff(chars_first)
    return np.stack([word, most, mean]).astype(np.float32)


def windows(first: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and text of each window. Texts without words have none."""
    n = np.diff(first)
    number = np.where(n > 0, np.maximum(-(-(n - WINDOW) // stride), 0) + 1, 0)
    of = np.repeat(np.arange(len(n)), number)
    start = first[of] + stride * (np.arange(len(of)) - np.repeat(np.cumsum(number) - number, number))
    return start, np.minimum(first[of + 1] - start, WINDOW), of


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Two gated recurrent layers, one in each direction, attention pooling and a logistic output."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.4, shape).astype(np.float32)
        self.p = {"attend": draw(2 * HIDDEN, 2 * HIDDEN), "weigh": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "base": np.zeros(1, np.float32)}
        for way in "fb":
            self.p |= {f"in_{way}": draw(3 * HIDDEN, _INPUTS), f"own_{way}": draw(3 * HIDDEN, HIDDEN), f"bias_{way}": np.zeros((3 * HIDDEN, 1), np.float32)}

    def logits(self, inputs: np.ndarray, start: np.ndarray, size: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """The logit of each window over the words of ``inputs``; with ``keep``, also what :meth:`gradients` needs."""
        p, n = self.p, len(start)
        at = np.minimum(start + np.arange(WINDOW)[:, None], inputs.shape[1] - 1)
        real = np.arange(WINDOW)[:, None] < size
        states, kept = np.zeros((WINDOW, 2 * HIDDEN, n), np.float32), []
        for side, way in enumerate("fb"):
            h = np.zeros((HIDDEN, n), np.float32)
            for t in range(WINDOW) if way == "f" else range(WINDOW - 1, -1, -1):
                x, own = p[f"in_{way}"] @ inputs[:, at[t]] + p[f"bias_{way}"], p[f"own_{way}"] @ h
                gates = _sigmoid(x[: 2 * HIDDEN] + own[: 2 * HIDDEN])
                hold, reset = gates[:HIDDEN], gates[HIDDEN:]
                new = np.tanh(x[2 * HIDDEN :] + reset * own[2 * HIDDEN :])
                before, h = h, (new + hold * (h - new)) * real[t]
                states[t, side * HIDDEN : (side + 1) * HIDDEN] = h
                if keep:
                    kept.append((way, t, before, hold, reset, new, own[2 * HIDDEN :]))
        mixed = np.tanh(p["attend"] @ states)
        score = np.where(real, np.einsum("i,tin->tn", p["weigh"], mixed), -1e9)
        share = np.exp(score - score.max(0))
        share /= share.sum(0)
        pooled = np.einsum("tn,tin->in", share, states)
        return p["out"] @ pooled + p["base"], (at, real, states, kept, mixed, share, pooled, inputs) if keep else ()

    def all_logits(self, inputs: np.ndarray, start: np.ndarray, size: np.ndarray, block: int = 1_000) -> np.ndarray:
        """The logit of each window, computed in blocks that fit a processor's cache."""
        return np.concatenate([self.logits(inputs, start[i : i + block], size[i : i + block])[0] for i in range(0, len(start), block)])

    def gradients(self, slope: np.ndarray, kept: tuple) -> dict[str, np.ndarray]:
        """Gradient of the loss for each parameter, given its slope in each logit."""
        at, real, states, steps, mixed, share, pooled, inputs = kept
        p, g = self.p, {k: np.zeros_like(v) for k, v in self.p.items()}
        g["out"], g["base"] = pooled @ slope, slope.sum(keepdims=True)
        by_pool = np.outer(p["out"], slope)
        by_share = np.einsum("in,tin->tn", by_pool, states)
        by_score = share * (by_share - (share * by_share).sum(0)) * real
        g["weigh"] = np.einsum("tn,tin->i", by_score, mixed)
        by_mixed = by_score[:, None] * p["weigh"][:, None] * (1 - mixed**2)
        g["attend"] = np.einsum("tin,tjn->ij", by_mixed, states)
        by_state = share[:, None] * by_pool + p["attend"].T @ by_mixed
        flow = {way: np.zeros((HIDDEN, len(slope)), np.float32) for way in "fb"}
        for way, t, before, hold, reset, new, own in reversed(steps):
            side = 0 if way == "f" else HIDDEN
            by_h = (by_state[t, side : side + HIDDEN] + flow[way]) * real[t]
            by_new = by_h * (1 - hold) * (1 - new**2)
            by_hold = by_h * (before - new) * hold * (1 - hold)
            by_reset = by_new * own * reset * (1 - reset)
            by_x = np.concatenate([by_hold, by_reset, by_new])
            by_own = np.concatenate([by_hold, by_reset, by_new * reset])
            g[f"in_{way}"] += by_x @ inputs[:, at[t]].T
            g[f"bias_{way}"] += by_x.sum(1, keepdims=True)
            g[f"own_{way}"] += by_own @ before.T
            flow[way] = by_h * hold + p[f"own_{way}"].T @ by_own
        return g


def highest(values: np.ndarray, of: np.ndarray, texts: int) -> np.ndarray:
    """The number of the window with the highest value of each text that has windows."""
    order = np.lexsort((values, of))
    last = np.ones(len(of), bool)
    last[:-1] = of[1:] != of[:-1]
    return order[last]


@dataclass(frozen=True)
class ToxicityModel:
    """Ratios of words and character sequences, the network, and the curve from logits to scores."""

    word: np.ndarray
    chars: np.ndarray
    network: Network
    slope: float
    offset: float

    def logits(self, texts: pa.Array) -> np.ndarray:
        """The highest window logit of each text; texts without words have the lowest of all, -20."""
        word, first, chars, chars_first = word_buckets(texts)
        out = np.full(len(texts), -20.0)
        start, size, of = windows(first, STRIDE)
        if len(start):
            inputs = word_inputs(self.word[word], self.chars[chars], chars_first)
            np.maximum.at(out, of, self.network.all_logits(inputs, start, size))
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(np.clip(self.slope * self.logits(texts) + self.offset, -30, 30))


def fit_toxicity(sample: pa.Table, epochs: int = 10, seed: int = 0) -> ToxicityModel:
    """A model from the columns ``text`` and ``label`` (0 or 1).

    Every fourth row tells the curve from logits to scores, the others the
    ratios and the network. With fewer than 8 rows of either label, every text
    gets the same score: the smoothed share of label 1.
    """
    texts, labels = sample["text"].combine_chunks(), sample["label"].to_numpy() == 1
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    width = 1 << BUCKET_BITS
    if min(labels.sum(), (~labels).sum()) < 8:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return ToxicityModel(np.zeros(width, np.float32), np.zeros(width, np.float32), Network(), 0.0, float(np.log(share / (1 - share))))
    rank = np.zeros(len(labels), int)
    for side in (labels, ~labels):
        rank[side] = np.arange(side.sum())
    apart = rank % 4 == 3
    own, y = texts.filter(pa.array(~apart)), labels[~apart]
    share = y.mean()

    # Each text's own count is left out of the ratios that it is trained with.
    parts, counts = [], {"word": np.zeros((2, width)), "chars": np.zeros((2, width))}
    for begin, end in pieces(own):
        word, first, chars, chars_first = word_buckets(own.slice(begin, end - begin))
        parts.append((word, first, chars, chars_first, y[begin:end]))
        of = np.repeat(np.arange(end - begin), np.diff(first))
        for name, bucket, text in (("word", word, of), ("chars", chars, np.repeat(of, np.diff(chars_first)))):
            keys = sorted_distinct(text * width + bucket)
            np.add.at(counts[name], (y[begin:end][keys // width].astype(int), keys % width), 1)
    inputs, firsts = [], [np.zeros(1, int)]
    for word, first, chars, chars_first, side in parts:
        ratio = {}
        of = np.repeat(np.arange(len(side)), np.diff(first))
        for name, bucket, text in (("word", word, of), ("chars", chars, np.repeat(of, np.diff(chars_first)))):
            left = counts[name][:, bucket].copy()
            left[side[text].astype(int), np.arange(len(bucket))] -= 1
            ratio[name] = log_ratios(left, share)
        inputs.append(word_inputs(ratio["word"], ratio["chars"], chars_first))
        firsts.append(first[1:] + firsts[-1][-1])
    inputs, first = np.concatenate(inputs, axis=1), np.concatenate(firsts)

    network, rng = Network(seed), np.random.default_rng(seed)
    start, size, of = windows(first, TRAIN_STRIDE)
    mean = {k: np.zeros_like(v) for k, v in network.p.items()}
    square = {k: np.zeros_like(v) for k, v in network.p.items()}
    value, step = inputs[0][np.minimum(start + np.arange(WINDOW)[:, None], inputs.shape[1] - 1)].max(0), 0
    for epoch in range(epochs):
        if epoch:
            value = network.all_logits(inputs, start, size)
        top = rng.permutation(highest(value, of, len(y)))
        for i in range(0, len(top), 64):
            batch = top[i : i + 64]
            words = np.minimum(start[batch] + np.arange(WINDOW)[:, None], inputs.shape[1] - 1).T.ravel()
            logits, kept = network.logits(inputs[:, words], np.arange(len(batch)) * WINDOW, size[batch], keep=True)
            grads = network.gradients(((_sigmoid(logits) - y[of[batch]]) / len(batch)).astype(np.float32), kept)
            step += 1
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g**2 - square[k])
                network.p[k] -= 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
    model = ToxicityModel(log_ratios(counts["word"], share), log_ratios(counts["chars"], share), network, 1.0, 0.0)
    held = texts.filter(pa.array(apart))
    logits = np.concatenate([model.logits(held.slice(b, e - b)) for b, e in pieces(held)])
    return ToxicityModel(model.word, model.chars, network, *logistic_curve(logits, labels[apart].astype(float)))


def train_toxicity(docs: DataFrame, labels: DataFrame, target: str = "toxic", most: int = TRAIN_ROWS) -> ToxicityModel:
    """A model fitted on at most ``most`` rows of ``labels``."""
    return fit_toxicity(labelled_sample(docs, labels, target, most))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, score)`` for each row: how likely its text has label 1.

    Only the text decides, all of it. Null and empty texts get the lowest score
    of the model; repeated rows and null ids are scored as any other; other
    columns are not read. An empty table gives an empty table.
    """
    work = lambda texts: [pa.array(model.scores(texts).astype(np.float64))]
    return map_texts(docs, {"doc_id": F.col(id_column)}, F.col(text_column), "score double", work)
