"""Language identification from averaged subword embeddings.

A text is lower-cased and every run of two to four characters inside a word, with
marks for the word's ends, is hashed to a row of an embedding table. The average of these
rows goes through a linear softmax. Embeddings and weights are trained together by
stochastic gradient descent. A held-back part of the training rows sets a
temperature that makes the scores honest, and the score below which a prediction is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchpulse.llm.learning import Adagrad, Features, batches, collect_examples, fold, sample_rows

TRAIN_ROWS = 4_000  # rows with a known language that a model is fitted on, at most
FOLDS, HELD_OUT = 4, 2
BUCKETS = 1 << 15
WIDTH = 12
EPOCHS = 8
CHUNK = 1 << 20  # characters handled at a time
UNKNOWN = "und"
_FACTORS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D), np.uint32(0x27D4EB2F))


def _letters() -> np.ndarray:
    """Per code point, whether it is a letter (marks between letters count as such)."""
    table = np.zeros(0x110000, bool)
    table[[i for i in range(0x110000) if chr(i).isalpha()]] = True
    return table


_LETTERS: list[np.ndarray] = []


def subwords(text: str | None) -> list[np.ndarray]:
    """Hashed subwords of a text, in pieces; empty for a text without letters."""
    if not text:
        return []
    if not _LETTERS:
        _LETTERS.append(_letters())
    pieces = []
    lowered = text.lower()
    for at in range(0, len(lowered), CHUNK):
        codes = np.frombuffer(lowered[max(at - 3, 0) : at + CHUNK].encode("utf-32-le", "surrogatepass"), "<u4")
        inside = _LETTERS[0][codes]
        if not inside.any():
            continue
        codes = np.concatenate([[0], np.where(inside, codes, 0), [0]]).astype(np.uint32)
        letter = codes != 0
        mixed = codes * _FACTORS[0]
        hashed = mixed
        for size in range(2, 5):
            count = len(codes) - size + 1
            if count < 1:
                break
            hashed = hashed[:count] * _FACTORS[size - 1] + mixed[size - 1 :]
            # A subword may begin or end at a word's edge but not cross it.
            whole = letter[:-1] | letter[1:] if size == 2 else letter[1 : 1 + count]
            if size == 4:
                whole = whole & letter[2 : 2 + count]
            pieces.append((hashed[whole] >> np.uint32(17)).astype(np.int32))
    return pieces


def features(text: str | None) -> Features:
    """Distinct subwords and their share of the text's subwords."""
    pieces = subwords(text)
    if not pieces:
        return np.zeros(0, np.int32), np.zeros(0)
    counts = np.bincount(np.concatenate(pieces), minlength=BUCKETS)
    index = np.flatnonzero(counts)
    return index, counts[index] / counts.sum()


@dataclass
class LanguageModel:
    """Per subword its logits (embedding times softmax weights), and the calibration."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    temperature: float
    reject_below: float

    def probabilities(self, text: str | None) -> np.ndarray | None:
        """Calibrated probability per language; None for a text without letters."""
        pieces = subwords(text)
        count = sum(map(len, pieces))
        if not count or not self.languages:
            return None
        total = sum(self.logits[p].sum(axis=0, dtype=np.float64) for p in pieces)
        return _softmax(((total / count + self.bias) / self.temperature)[None])[0]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(examples: list[tuple[Features, str]], epochs: int = EPOCHS, seed: int = 3) -> LanguageModel:
    """Fit embeddings, softmax weights and calibration; one row in five only calibrates."""
    languages = sorted({y for _, y in examples})
    number = {y: i for i, y in enumerate(languages)}
    usable = [(f, number[y]) for f, y in examples if len(f[0])]
    held, kept = usable[::5], [x for i, x in enumerate(usable) if i % 5] or usable
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (BUCKETS, WIDTH))
    weight, bias = rng.normal(0, 0.1, (WIDTH, len(languages))), np.zeros(len(languages))
    steps = Adagrad(table, 0.3), Adagrad(weight, 0.1), Adagrad(bias, 0.1)
    for _ in range(epochs if kept else 0):
        for b in batches(kept, 64, rng):
            mean = b.sums(table[b.index] * b.value[:, None])
            error = _softmax(mean @ weight + bias)
            error[np.arange(b.size), b.target] -= 1
            error /= b.size
            back = (error @ weight.T)[b.row] * b.value[:, None]
            change = np.stack([np.bincount(b.index, g, BUCKETS) for g in back.T], 1)
            for step, gradient in zip(steps, (change, mean.T @ error, error.sum(axis=0)), strict=True):
                step.step(gradient)
    logits = table @ weight
    temperature, reject = 1.0, 0.0
    if held and len(languages) > 1:
        raw = np.stack([f[1] @ logits[f[0]] + bias for f, _ in held])
        truth = np.array([y for _, y in held])
        loss = lambda t: -np.log(_softmax(raw / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        temperature = float(min(np.geomspace(0.1, 5, 40), key=loss))
        scores = _softmax(raw / temperature)
        right = scores.argmax(axis=1) == truth
        # Rejection never costs more than one in a thousand right predictions.
        reject = float(min(0.5, np.quantile(scores.max(axis=1)[right], 0.001) * 0.9)) if right.any() else 0.0
    return LanguageModel(languages, logits.astype(np.float32), bias, temperature, reject)


def train(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", max_rows: int = TRAIN_ROWS
) -> LanguageModel:
    """Fit on at most ``max_rows`` rows with a known language outside the held-out fold."""
    known = docs.filter(F.col(lang_col).isNotNull() & (fold(id_col, FOLDS) != HELD_OUT)).select(
        F.col(id_col).alias("_id"), F.col(lang_col).alias("_lang")
    )
    chosen = F.broadcast(sample_rows(known, max_rows, "_id", "_lang").distinct())
    rows = docs.select(
        F.col(id_col).alias("_id"), F.col(lang_col).alias("_lang"), F.col(text_col).alias("_text")
    ).join(chosen, ["_id", "_lang"]).limit(2 * max_rows)
    return fit(collect_examples(rows, "_text", "_lang", features))


def identify(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang`` and ``score``; ``und`` with score 0 for a text without letters."""

    @F.pandas_udf("struct<lang string, score double>")
    def identified(texts: pd.Series) -> pd.DataFrame:
        found = []
        for p in map(model.probabilities, texts):
            found.append((UNKNOWN, 0.0) if p is None else (model.languages[int(p.argmax())], float(p.max())))
        return pd.DataFrame(found, columns=["lang", "score"])

    return identified(text)


def identify_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Per row of ``docs``: its id, ``held_out``, ``lang_pred``, ``score`` and ``rejected``.

    NULL, empty and letter-free texts are ``und`` and rejected, and so is every text when
    no row names its language. ``lang_pred`` names the best language even where the score is too low
    to be trusted. Repeated rows stay; an empty table gives an empty result."""
    model = train(docs, id_col, text_col, lang_col)
    found = docs.select(
        F.col(id_col), (fold(id_col, FOLDS) == HELD_OUT).alias("held_out"), identify(model, F.col(text_col)).alias("_p")
    )
    rejected = (F.col("_p.lang") == UNKNOWN) | (F.col("_p.score") < model.reject_below)
    return found.select(
        id_col, "held_out", F.col("_p.lang").alias("lang_pred"), F.col("_p.score").alias("score"), rejected.alias("rejected")
    )


def keep_identified(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """``docs`` without the rows whose language is rejected; all columns stay as they are."""
    model = train(docs, id_col, text_col, lang_col)
    found = identify(model, F.col(text_col))
    return docs.filter((found["lang"] != UNKNOWN) & (found["score"] >= model.reject_below))
