"""Shared parts of the trained text classifiers: folds, bounded training samples,
sparse batches and gradient steps in numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Features = tuple[np.ndarray, np.ndarray]


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as make it differ from all columns of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def fold(id_col: Column | str, folds: int) -> Column:
    """A row's fold: CRC-32 of its id as text, modulo ``folds`` (a NULL id counts as empty text)."""
    text = F.coalesce(F.col(id_col).cast("string") if isinstance(id_col, str) else id_col, F.lit(""))
    return (F.crc32(text.cast("binary")) % folds).cast("int")


def sample_rows(rows: DataFrame, limit: int, *keys: str) -> DataFrame:
    """At most ``limit`` rows, the same ones on every run: those whose keys hash lowest."""
    return rows.orderBy(F.xxhash64(*keys), *keys).limit(limit)


@dataclass
class Batch:
    """Sparse examples: ``index`` and ``value`` of all entries, ``row`` of each, and targets."""

    index: np.ndarray
    value: np.ndarray
    row: np.ndarray
    target: np.ndarray

    @property
    def size(self) -> int:
        return len(self.target)

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """Per example, the sum of its entries (of each column of ``entries``)."""
        if entries.ndim == 1:
            return np.bincount(self.row, entries, self.size)
        return np.stack([np.bincount(self.row, e, self.size) for e in entries.T], 1)


def collect_examples(
    docs: DataFrame, text: str, target: str, extract: Callable[[str | None], Features]
) -> list[tuple[Features, float]]:
    """Features and target of each row of a bounded sample; extraction runs on the executors."""

    @F.pandas_udf("struct<i binary, v binary>")
    def packed(texts: pd.Series) -> pd.DataFrame:
        found = [extract(t) for t in texts]
        return pd.DataFrame({
            "i": [i.astype("<i4").tobytes() for i, _ in found],
            "v": [v.astype("<f4").tobytes() for _, v in found],
        })

    rows = docs.select(packed(F.col(text)).alias("x"), F.col(target).alias("y")).collect()
    return [
        ((np.frombuffer(r.x.i, "<i4"), np.frombuffer(r.x.v, "<f4")), r.y) for r in rows
    ]


def batches(
    examples: list[tuple[Features, float]], size: int, rng: np.random.Generator
) -> Iterator[Batch]:
    """One shuffled pass over the examples."""
    order = rng.permutation(len(examples))
    for at in range(0, len(order), size):
        part = [examples[i] for i in order[at : at + size]]
        yield Batch(
            np.concatenate([f[0] for f, _ in part]),
            np.concatenate([f[1] for f, _ in part]).astype(np.float64),
            np.repeat(np.arange(len(part)), [len(f[0]) for f, _ in part]),
            np.array([y for _, y in part]),
        )


def sigmoid(x: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adagrad:
    """Adagrad steps for one parameter array, in place."""

    def __init__(self, values: np.ndarray, rate: float) -> None:
        self.values, self.rate, self.seen = values, rate, np.full(values.shape, 1e-6)

    def step(self, gradient: np.ndarray) -> np.ndarray:
        """Apply one gradient; returns each entry's step size."""
        self.seen += gradient * gradient
        rates = self.rate / np.sqrt(self.seen)
        self.values -= rates * gradient
        return rates
