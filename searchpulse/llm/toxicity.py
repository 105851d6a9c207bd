"""Toxicity by weak supervision.

Many simple voters look at a text: a general list of insults, patterns such as an
insult aimed at the reader, and words and word beginnings that the labelled rows
show to mark toxic texts. No voter is right always, and many overlap. A generative label
model estimates, by expectation maximisation over labelled and unlabelled rows,
how often each voter fires on toxic and on clean texts and how strongly voters are
correlated; correlated voters share their weight. Its posterior labels then
train a sparse linear classifier over words and word beginnings, which scores every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchpulse.llm.learning import Adagrad, Features, batches, collect_examples, fold, sample_rows, sigmoid
from searchpulse.session import ensure_checkpoint_dir

TRAIN_ROWS = 10_000  # labelled rows that models are fitted on, at most; as many unlabelled ones join them
FOLDS = 5
TOXIC = 0.5
BUCKETS = 1 << 18
PREFIXES = (4, 5, 6)
MAX_VOTERS = 400
MIN_TOXIC_TEXTS = 4  # a learned voter fires on at least so many toxic texts,
MIN_TOXIC_SHARE = 0.01  # and on at least this share of them
MIN_PRECISION = 0.9
EPOCHS = 8
SPARSITY = 2e-3

# Insults in common use.
INSULTS = (
    "bastard", "clown", "coward", "cretin", "disgusting", "dumb", "dumbass", "fool", "freak", "garbage",
    "idiot", "idiotic", "imbecile", "jerk", "liar", "loser", "lowlife", "moron", "moronic", "parasite",
    "pathetic", "pig", "scum", "stupid", "trash", "useless", "vermin", "worthless",
    "abschaum", "arschloch", "dummkopf", "versager", "wertlos", "connard", "imbécile", "ordure", "débile",
    "basura", "escoria", "estúpido", "idiota", "imbécil", "inútil",
)
_INSULT = "|".join(INSULTS)
PATTERNS = (
    rf"\b({_INSULT})\b",
    rf"\byou(?:'re| are)?(?: an?| such an?| all)? (?:\w+ )?({_INSULT})s?\b",
    rf"\b({_INSULT})\b.*\b(?!\1\b)({_INSULT})\b",
    r"\b(?:shut up|get lost|go away|drop dead|kill yourself)\b",
    r"\b(?:i|we) (?:hate|despise) (?:you|them|those)\b",
)
_WORDS = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> set[str]:
    """Distinct lower-cased words of a text, and word beginnings marked with a ``*``."""
    words = set(_WORDS.findall(text.lower())) if text else set()
    return words | {w[:n] + "*" for w in words for n in PREFIXES if len(w) > n}


def _weigh(text: str | None, weight_of: Callable[[str], float]) -> float:
    return sum(map(weight_of, set(_WORDS.findall(text.lower())))) if text else 0.0


def _numbers(word: str) -> list[int]:
    """Feature numbers of a word: itself and its beginnings."""
    parts = [word, *(word[:n] + "*" for n in PREFIXES if len(word) > n)]
    return [crc32(p.encode("utf-8", "surrogatepass")) % BUCKETS for p in parts]


def features(text: str | None) -> Features:
    """Hashed words and word beginnings with the number of distinct words that have each."""
    words = set(_WORDS.findall(text.lower())) if text else set()
    index, counts = np.unique(np.array([n for w in words for n in _numbers(w)], np.int64), return_counts=True)
    return index, counts.astype(np.float64)


def signature(text: str | None) -> str:
    """The lowest four word hashes; near-copies share them, other texts hardly ever do."""
    words = set(text.lower().encode("utf-8", "surrogatepass").split()) if text else set()
    return str(sorted(map(crc32, words))[:4])


def mine_voters(rows: DataFrame, text: str, target: str) -> list[str]:
    """Terms that mark toxic texts: of bounded labelled rows, at most :data:`MAX_VOTERS`.

    Terms are counted per class by Spark. A term is left out where a shorter
    beginning of it is as precise."""

    @F.pandas_udf("array<string>")
    def listed(texts: pd.Series) -> pd.Series:
        return pd.Series([list(terms(t)) for t in texts])

    counted = rows.select(F.explode(listed(F.col(text))).alias("term"), F.col(target).alias("y")).groupBy("term").agg(
        F.sum("y").alias("toxic"), F.count(F.lit(1)).alias("n")
    )
    least = max(MIN_TOXIC_TEXTS, MIN_TOXIC_SHARE * (rows.agg(F.sum(target)).first()[0] or 0))
    good = counted.filter((F.col("toxic") >= least) & (F.col("toxic") >= MIN_PRECISION * F.col("n")))
    found = good.orderBy(F.desc("toxic"), F.length("term"), "term").limit(10 * MAX_VOTERS).collect()
    return _prune([(r.term, r.toxic / r.n) for r in found])


def _prune(found: list[tuple[str, float]]) -> list[str]:
    """Terms without those that a chosen beginning covers with the same precision."""
    chosen: dict[str, float] = {}
    for term, precision in found:
        bare = term.rstrip("*")
        if all(chosen.get(bare[:n] + "*", 0) < precision for n in PREFIXES):
            chosen[term] = precision
    return list(chosen)[:MAX_VOTERS]


def votes(text: str | None, learned: list[str]) -> np.ndarray:
    """Which voters fire on a text: the fixed patterns, then the learned terms."""
    found = terms(text)
    lowered = (text or "").lower()
    insulted = not found.isdisjoint(INSULTS)
    fixed = [
        bool(re.search(p, lowered, re.DOTALL)) if insulted or "(?:i|" in p or "shut" in p else False for p in PATTERNS
    ]
    return np.array(fixed + [t in found for t in learned])


@dataclass
class LabelModel:
    """How often each voter fires on clean and toxic texts, which voters are correlated,
    and how often a text is toxic overall and when no voter fires."""

    prior: float
    silent: float
    clean: np.ndarray
    toxic: np.ndarray
    related: np.ndarray

    def posterior(self, fired: np.ndarray) -> np.ndarray:
        """Probability that each row of votes belongs to a toxic text.

        A voter that stays silent abstains. Correlated voters that fire together share
        their weight, so copies of one voter count as one."""
        odds = lambda p: np.log(p / (1 - p))
        votes_ = fired.astype(np.float64)
        weight = votes_ / (1 + votes_ @ self.related)
        found = odds(self.prior) + weight @ np.log(self.toxic / self.clean)
        return sigmoid(np.where(fired.any(axis=1), found, odds(self.silent)))


def fit_labels(fired: np.ndarray, known: np.ndarray, rounds: int = 10) -> LabelModel:
    """Expectation maximisation; ``known`` is 0 or 1 for labelled rows and NaN for others."""
    labelled = ~np.isnan(known)
    q = np.where(labelled, known, fired.any(axis=1) * 0.9)
    votes_ = fired.astype(np.float64)
    silent = ~fired.any(axis=1)
    for _ in range(rounds):
        share = lambda x, low=1e-3: float(np.clip((x.sum() + low) / (len(x) + 1), low, 1 - low))
        toxic = (q @ votes_ + 1e-3) / (q.sum() + 1)
        clean = ((1 - q) @ votes_ + 0.02) / ((1 - q).sum() + 1)
        # Correlation of voters among toxic texts, beyond what the class explains.
        centred = (votes_ - toxic) * np.sqrt(q)[:, None]
        spread = np.sqrt((centred**2).sum(axis=0)) + 1e-9
        related = np.clip(centred.T @ centred / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(related, 0)
        model = LabelModel(share(q), share(q[silent]), clean.clip(1e-6, 1 - 1e-6), toxic.clip(1e-6, 1 - 1e-6), related)
        q = np.where(labelled, known, model.posterior(fired))
    return model


@dataclass
class ToxicityModel:
    """Sparse linear classifier: bias and one weight per feature."""

    bias: float
    weight: np.ndarray

    def scorer(self) -> Callable[[str | None], float]:
        """A function from text to probability that remembers the words it has seen."""

        @lru_cache(maxsize=1 << 18)
        def weight_of(word: str) -> float:
            return float(self.weight[_numbers(word)].sum())

        return lambda text: float(sigmoid(self.bias + _weigh(text, weight_of)))


def fit(examples: list[tuple[Features, float]], epochs: int = EPOCHS, seed: int = 5) -> ToxicityModel:
    """Logistic regression on posterior labels; small weights shrink to zero."""
    rng = np.random.default_rng(seed)
    weight, bias = np.zeros(BUCKETS), np.full(1, -2.0)
    steps = Adagrad(weight, 0.3), Adagrad(bias, 0.1)
    for _ in range(epochs):
        for b in batches(examples, 256, rng):
            error = sigmoid(bias[0] + b.sums(weight[b.index] * b.value)) - b.target
            rates = steps[0].step(np.bincount(b.index, error[b.row] * b.value / b.size, BUCKETS))
            weight[:] = np.sign(weight) * np.maximum(np.abs(weight) - rates.clip(max=1) * SPARSITY, 0)
            steps[1].step(np.array([error.mean()]))
    return ToxicityModel(float(bias[0]), weight.astype(np.float32))


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "toxic", max_rows: int = TRAIN_ROWS,
) -> ToxicityModel:
    """Fit voters, label model and classifier on at most ``max_rows`` labelled rows outside
    fold 0 of :data:`FOLDS`, and at most as many unlabelled ones."""
    wanted = labels.filter(F.col(label_col).isNotNull() & (fold(id_col, FOLDS) != 0)).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_y")
    )
    chosen = sample_rows(wanted, max_rows, "_id", "_y")
    others = sample_rows(
        docs.filter(fold(id_col, FOLDS) != 0).select(F.col(id_col).alias("_id"), F.lit(None).cast("double").alias("_y")),
        max_rows // 2, "_id",
    ).join(chosen, "_id", "left_anti")
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    signed = F.pandas_udf(lambda column: column.map(signature), "string")
    # Of near-copies one is enough: a group of them would make all its words look telling.
    rows = texts.join(F.broadcast(chosen.unionByName(others)), "_id").groupBy(signed("_text").alias("_s")).agg(
        F.max(F.struct("_y", "_text")).alias("_r")
    ).select("_r.*").checkpoint(eager=True)
    learned = mine_voters(rows.filter("_y is not null"), "_text", "_y")

    @F.pandas_udf("binary")
    def voted(column: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(votes(t, learned)).tobytes() for t in column])

    marked = rows.withColumn("_votes", voted("_text")).select("_text", F.struct("_votes", "_y").alias("_z"))
    found = collect_examples(marked, "_text", "_z", features)
    if not found:
        return ToxicityModel(-2.0, np.zeros(BUCKETS, np.float32))
    packed = np.stack([np.frombuffer(z["_votes"], np.uint8) for _, z in found])
    fired = np.unpackbits(packed, axis=1)[:, : len(PATTERNS) + len(learned)].astype(bool)
    known = np.array([np.nan if z["_y"] is None else z["_y"] for _, z in found])
    posterior = fit_labels(fired, known).posterior(fired)
    return fit([(f, float(p)) for (f, _), p in zip(found, posterior, strict=True)])


def score(model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic; NULL and empty texts get that of a text without words."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        rate = model.scorer()
        return pd.Series([rate(t) for t in texts], dtype="float64")

    return scored(text)


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5).

    NULL and empty texts are scored as texts without words, which are clean. Repeated rows
    and NULL ids stay; an empty table gives an empty result."""
    ensure_checkpoint_dir(docs.sparkSession)
    model = train(docs, labels, id_col, text_col)
    return docs.select(
        F.col(id_col), (fold(id_col, FOLDS) == 0).alias("held_out"), score(model, F.col(text_col)).alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
