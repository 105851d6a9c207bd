"""Document quality by a factorisation machine.

Inputs are a document's hashed words and statistics of its structure: how
letters, capitals, digits and symbols are mixed, how often a word repeats the one
before it, how lines repeat, and how long the text is. Each statistic is also
taken over the worst stretch of the text, so junk inside a long clean document shows.
The machine learns a weight per feature and a low-rank vector per feature whose
products weigh every pair of features. All pairs of a document are summed in
linear time: half of (the square of the sum minus the sum of the squares).
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchpulse.llm.learning import Adagrad, Batch, Features, batches, collect_examples, fold, sample_rows, sigmoid

TRAIN_ROWS = 12_000  # labelled rows that a model is fitted on, at most
FOLDS = 5
ACCEPT = 0.3
WORD_BUCKETS = 1 << 15
BINS = 16
STRETCH = 48  # words in a stretch
RANK = 6
EPOCHS = 6

_CLASSES = np.zeros((256, 5))  # per byte: letter, capital, digit, symbol, bar
for _b in range(256):
    _c = chr(_b)
    _CLASSES[_b] = (
        _b >= 128 or _c.isalpha(), _b < 128 and _c.isupper(), _b < 128 and _c.isdigit(),
        33 <= _b < 127 and not _c.isalnum() and _c not in ".,;:'\"()-?", _c == "|",
    )
STATISTICS = 16


def _statistics(raw: bytes, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Structure statistics, each from 0 to 1."""
    n = max(len(words), 1)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASSES
    shares = counts / max(len(raw), 1)
    repeats = np.append(words[1:] == words[:-1], False) if len(words) else np.zeros(0, bool)
    lines = [x for x in raw.split(b"\n") if x]
    whole = [
        shares[0], counts[1] / max(counts[0], 1), shares[2], shares[3], shares[4],
        repeats.sum() / n, len(np.unique(words)) / n, len(set(lines)) / max(len(lines), 1),
        min(lengths.mean() / 16, 1) if len(lengths) else 0, min(np.log1p(len(raw)) / 16, 1),
        min(len(lines) * 8 / n, 1),
    ]
    if not len(words):
        return np.array(whole + [0.0] * (STATISTICS - len(whole)))
    starts = np.arange(0, len(words), STRETCH)
    sizes = np.minimum(len(words) - starts, STRETCH).clip(STRETCH // 3)
    ends = np.cumsum(lengths + 1)
    text = np.frombuffer(b" ".join(raw.split()) + b" ", np.uint8)
    at = np.append(0, ends[starts[1:] - 1])
    worst = [np.add.reduceat(repeats, starts, dtype=float) / sizes]
    per_byte = np.diff(np.append(at, len(text))).clip(STRETCH)
    for k in (1, 2, 3, 4):
        worst.append(np.add.reduceat(_CLASSES[:, k][text], at) / per_byte)
    return np.array(whole + [w.max() for w in worst])


def features(text: str | None) -> Features:
    """Feature numbers and values of a text: one bin per statistic, then its hashed words."""
    raw = text.encode("utf-8", "surrogatepass") if text else b""
    parts = raw.split()
    words = np.fromiter(map(crc32, parts), np.uint32, len(parts))
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    level = np.sqrt(_statistics(raw, words, lengths).clip(0, 1))
    bins = np.arange(STATISTICS) * BINS + np.minimum(level * BINS, BINS - 1).astype(np.int64)
    hashed = np.unique(words % WORD_BUCKETS).astype(np.int64) + STATISTICS * BINS
    value = np.full(len(hashed), 0.3 / np.sqrt(max(len(hashed), 1)))
    return np.concatenate([bins, hashed]), np.concatenate([np.full(STATISTICS, 0.5), value])


@dataclass
class FactorizationMachine:
    """Bias, weights and factor vectors over all features."""

    bias: np.ndarray
    weight: np.ndarray
    factor: np.ndarray

    def raw(self, index: np.ndarray, value: np.ndarray) -> float:
        """Log-odds that a document with these features is of good quality."""
        scaled = self.factor[index] * value[:, None]
        pairs = scaled.sum(axis=0) ** 2 - (scaled**2).sum(axis=0)
        return float(self.bias[0] + self.weight[index] @ value + pairs.sum() / 2)


def _gradients(model: FactorizationMachine, b: Batch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scaled = model.factor[b.index] * b.value[:, None]
    total = b.sums(scaled)
    pairs = (total**2 - b.sums(scaled**2)).sum(axis=1) / 2
    error = sigmoid(model.bias[0] + b.sums(model.weight[b.index] * b.value) + pairs) - b.target
    each = error[b.row] * b.value / b.size
    width = len(model.weight)
    inner = each[:, None] * (total[b.row] - scaled)
    return (
        np.array([error.mean()]), np.bincount(b.index, each, width),
        np.stack([np.bincount(b.index, g, width) for g in inner.T], 1),
    )


def fit(examples: list[tuple[Features, float]], rank: int = RANK, epochs: int = EPOCHS, seed: int = 7) -> FactorizationMachine:
    """Fit by stochastic gradient descent. Without examples every score is one half."""
    rng = np.random.default_rng(seed)
    width = STATISTICS * BINS + WORD_BUCKETS
    model = FactorizationMachine(np.zeros(1), np.zeros(width), rng.normal(0, 0.05, (width, rank)))
    if not examples:
        model.factor[:] = 0
        return model
    steps = [Adagrad(model.bias, 0.2), Adagrad(model.weight, 0.2), Adagrad(model.factor, 0.05)]
    for _ in range(epochs):
        for b in batches(examples, 128, rng):
            for step, gradient in zip(steps, _gradients(model, b), strict=True):
                step.step(gradient)
    return model


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", max_rows: int = TRAIN_ROWS,
) -> FactorizationMachine:
    """Fit on at most ``max_rows`` labelled rows outside fold 0 of :data:`FOLDS`.

    The sample of labels is bounded, so it is sent to the documents, which stay in place. Of a repeated id one
    row is used, that with the lowest text, so the examples are bounded too."""
    wanted = labels.filter(F.col(label_col).isNotNull() & (fold(id_col, FOLDS) != 0)).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_y")
    )
    chosen = F.broadcast(sample_rows(wanted, max_rows, "_id", "_y"))
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(chosen, "_id")
    rows = rows.groupBy("_id").agg(F.min("_text").alias("_text"), F.min("_y").alias("_y"))
    return fit(collect_examples(rows, "_text", "_y", features))


def score(model: FactorizationMachine, text: Column) -> Column:
    """Probability of good quality for any text, NULL and empty ones included."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([float(sigmoid(model.raw(*features(t)))) for t in texts], dtype="float64")

    return scored(text)


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.3).

    NULL and empty texts get the score of a text without words. Repeated rows stay, NULL ids
    too; an empty table gives an empty result, and without labels every score is 0.5."""
    model = train(docs, labels, id_col, text_col)
    return docs.select(
        F.col(id_col), (fold(id_col, FOLDS) == 0).alias("held_out"), score(model, F.col(text_col)).alias("score")
    ).withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose quality score is under 0.3; all columns stay as they are."""
    model = train(docs, labels, id_col, text_col)
    return docs.filter(score(model, F.col(text_col)) >= ACCEPT)
