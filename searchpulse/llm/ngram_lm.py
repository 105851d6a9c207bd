"""Language-model scores from an n-gram trie in Elias-Fano coding.

Training counts every word, then level by level the n-grams whose parts are in the trie.
Each level is a sorted run of (context, next word) pairs. It is cut into slices that are built
in parallel and saved to the shared folder, from where all Python workers map them into memory; only a
folder that cannot be mapped is copied, once for each executor. In a slice, Elias-Fano coded pointers give the range of next words of
each context; the search for a word stays inside that range. Probabilities take one byte each.

The probability of a word is interpolated over the orders: the discounted share seen after
its longest context, plus what the discount left over times the probability after the next shorter
context. A begin and an end mark frame every text. Word counts are exact, so the trie also gives the score
of a plain word-frequency model.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchpulse.llm import elias_fano
from searchpulse.llm.learning import fold
from searchpulse.session import job_dir

FOLDS, HELD_OUT = 5, 1
ORDER = 3
MIN_COUNT = 1  # an n-gram of two or more words is stored once seen so often
DISCOUNT = 0.6
SLICE = 1_000_000  # entries in a slice, about
CHUNK = 800_000  # words handled at a time in a task
EDGE = 0  # hash of the mark at a text's begin and end
_STEP = 0.036  # a byte of a stored probability stands for so many decades


def _quantise(share: np.ndarray) -> np.ndarray:
    return np.clip(np.round(-np.log10(share) / _STEP), 0, 255).astype(np.uint8)


def _restore(code: np.ndarray) -> np.ndarray:
    return 10 ** (-_STEP * code)


def _pack_counts(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Counts in a byte each; the few from 255 up are listed beside."""
    large = np.flatnonzero(counts >= 255)
    return {"count": np.minimum(counts, 255).astype(np.uint8), "large_at": large, "large": counts[large].astype(np.int64)}


def _counts(arrays: dict[str, np.ndarray], at: np.ndarray) -> np.ndarray:
    """Exact counts at the given places."""
    found = arrays["count"][at].astype(np.int64)
    large = found == 255
    found[large] = arrays["large"][np.searchsorted(arrays["large_at"], at[large])]
    return found


def hashed_texts(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, slice]]:
    """Word hashes of texts with an edge mark before and after each text, in chunks.

    Yields the hashes, which text of the chunk each belongs to, and the texts' range. A-Z is
    lower-cased and words end at ASCII white space. NULL is an empty text. One text is never
    parted, so a chunk may hold a single longer one."""
    values, sizes, start, edge = [], [], 0, np.array([EDGE], np.int64)
    for at, text in enumerate(texts):
        words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
        hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)
        values += [edge, hashed, edge]
        sizes.append(len(words) + 2)
        if sum(sizes) >= CHUNK or at == len(texts) - 1:
            yield np.concatenate(values), np.repeat(np.arange(len(sizes)), sizes), slice(start, at + 1)
            values, sizes, start = [], [], at + 1


@dataclass
class Slice:
    """A run of one level: its first key, the number of entries before it, and its arrays."""

    first: int
    before: int
    arrays: dict[str, np.ndarray]


class Trie:
    """The slices of all levels, mapped from the saved files."""

    def __init__(self, levels: list[list[Slice]], tokens: int, words: int) -> None:
        self.levels, self.tokens, self.words = levels, tokens, words

    def _parts(self, level: int, keys: np.ndarray) -> Iterator[tuple[Slice, slice]]:
        """Slices that hold ascending ``keys``, each with the range of keys it may hold."""
        slices = self.levels[level]
        cuts = np.searchsorted(keys, np.array([s.first for s in slices[1:]], np.int64)).tolist()
        for s, a, b in zip(slices, [0, *cuts], [*cuts, len(keys)], strict=True):
            if a < b:
                yield s, slice(a, b)

    def find_words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number (-1 if unseen) and training count of ascending word hashes."""
        number, count = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
        for s, part in self._parts(0, hashes) if self.levels[0] else ():
            wanted, known = hashes[part], s.arrays["hash"]
            at = np.searchsorted(known, wanted).clip(max=len(known) - 1)
            hit = known[at] == wanted
            number[part] = np.where(hit, at + s.before, -1)
            count[part] = np.where(hit, _counts(s.arrays, at), 0)
        return number, count

    def counts(self, level: int, numbers: np.ndarray) -> np.ndarray:
        """Training counts of ascending entry numbers."""
        slices, found = self.levels[level], np.zeros(len(numbers), np.int64)
        cuts = np.searchsorted(numbers, [s.before for s in slices[1:]]).tolist()
        for s, a, b in zip(slices, [0, *cuts], [*cuts, len(numbers)], strict=True):
            found[a:b] = _counts(s.arrays, numbers[a:b] - s.before)
        return found

    def find_next(self, level: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number (-1 if unseen) and discounted share of ascending (context, word) keys."""
        number, share = np.full(len(keys), -1, np.int64), np.zeros(len(keys))
        for s, part in self._parts(level, keys) if self.levels[level] else ():
            context, word = keys[part] >> 32, (keys[part] & 0xFFFFFFFF).astype(np.uint32)
            low, high = self._range(s, context)
            end, known = high.copy(), s.arrays["word"]
            while (open_ := low < high).any():
                middle = (low + high) // 2
                less = open_ & (known[np.minimum(middle, len(known) - 1)] < word)
                low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
            at = low.clip(max=len(known) - 1)
            hit = (low < end) & (known[at] == word)
            number[part] = np.where(hit, at + s.before, -1)
            share[part] = np.where(hit, _restore(s.arrays["share"][at]), 0)
        return number, share

    @staticmethod
    def _range(s: Slice, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the next words of each context begin and end in a slice."""
        contexts = len(s.arrays["left"])
        at = context - (s.first >> 32)
        inside = (at >= 0) & (at < contexts)
        at = at.clip(0, contexts - 1)
        return tuple(np.where(inside, elias_fano.get(s.arrays, at + i), 0) for i in (0, 1))

    def left_over(self, level: int, contexts: np.ndarray) -> np.ndarray:
        """Share of the probability that ascending contexts leave to shorter ones."""
        left = np.ones(len(contexts))
        for s, part in self._parts(level, contexts << 32 | 0xFFFFFFFF) if self.levels[level] else ():
            at = contexts[part] - (s.first >> 32)
            inside = (at >= 0) & (at < len(s.arrays["left"]))
            left[part] = np.where(inside, s.arrays["left"][at.clip(0, len(s.arrays["left"]) - 1)] / 255, 1)
        return left


def _each(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, and the place of each key among them."""
    codes, distinct = pd.factorize(keys)
    order = np.argsort(distinct)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return distinct[order], place[codes]


def _tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in any order, and how often each occurs."""
    codes, distinct = pd.factorize(keys)
    return distinct, np.bincount(codes, minlength=len(distinct))


@dataclass
class Walk:
    """A chunk of texts followed through the trie, word by word."""

    word: np.ndarray  # low half of each word's hash, never zero
    count: np.ndarray
    number: np.ndarray  # of the longest n-gram of the current order that ends here
    inside: np.ndarray  # whether that n-gram lies within one text
    chance: np.ndarray

    @classmethod
    def begin(cls, trie: Trie, hashes: np.ndarray, text: np.ndarray) -> Walk:
        distinct, back = _each(hashes)
        number, count = trie.find_words(distinct)
        count = count[back]
        word = np.maximum(hashes & 0xFFFFFFFF, 1)
        chance = (count + 0.5) / (trie.tokens + 0.5 * (trie.words + 1))
        return cls(word, count, number[back], np.ones(len(hashes), bool), chance)

    def contexts(self, text: np.ndarray) -> np.ndarray:
        """Per word, the number of the n-gram just before it in its text, or -1."""
        before = np.append(-1, np.where(self.inside, self.number, -1)[:-1])
        return np.where(np.append(False, text[1:] == text[:-1]), before, -1)

    def deepen(self, trie: Trie, level: int, text: np.ndarray) -> None:
        """Go to n-grams of the next order and mix in their probabilities."""
        context = self.contexts(text)
        at = np.flatnonzero(context >= 0)
        keys, back = _each(context[at] << 32 | self.word[at])
        number, share = trie.find_next(level, keys)
        left = trie.left_over(level, keys >> 32)
        self.chance[at] = share[back] + left[back] * self.chance[at]
        self.number = np.full(len(text), -1, np.int64)
        self.number[at] = number[back]


def _pack(folder: str, first: int, count: int, arrays: dict[str, np.ndarray]) -> pd.DataFrame:
    """Save a slice as a file of its own, and say what is in it.

    A repeated task saves under another name, so no file is ever written twice."""
    from pyarrow.fs import FileSystem

    files, path = FileSystem.from_uri(folder)
    name, at, parts = uuid.uuid4().hex, 0, []
    with files.open_output_stream(f"{path}/{name}.slice", compression=None) as out:
        for key, a in arrays.items():
            parts.append([key, a.dtype.str, at, len(a)])
            out.write(a.tobytes() + bytes(-a.nbytes % 8))
            at += a.nbytes + -a.nbytes % 8
    return pd.DataFrame({"first": [first], "count": [count], "name": [name], "parts": [json.dumps(parts)]})


_SAVED = "first long, count long, name string, parts string"


def _word_slice(folder: str):
    """Builder of slices of words."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches) or [pd.DataFrame({"key": [], "n": []})])
        if len(rows):
            key, n = rows["key"].to_numpy(np.int64), rows["n"].to_numpy()
            yield _pack(folder, int(key[0]), len(key), {"hash": key, **_pack_counts(n)})

    return build


def _next_slice(folder: str, saved: SavedTrie):
    """Builder of slices one level below those saved."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches) or [pd.DataFrame({"key": []})])
        if not len(rows):
            return
        trie = saved.open()
        key, n = rows["key"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
        context = key >> 32
        total = trie.counts(len(trie.levels) - 1, context)
        context = context - context[0]
        left = np.full(context[-1] + 1, 255, np.uint8)
        left[context] = np.clip(np.round((1 - rows["seen"].to_numpy() / total) * 255), 1, 255)
        yield _pack(folder, int(key[0]), len(key), {
            "word": (key & 0xFFFFFFFF).astype(np.uint32), "share": _quantise((n - DISCOUNT) / total), "left": left,
            **_pack_counts(n), **elias_fano.encode(np.searchsorted(context, np.arange(context[-1] + 2))),
        })

    return build


_OPEN: dict[tuple, Trie] = {}


@dataclass
class SavedTrie:
    """What tasks need to open the trie: its folder, the slices of each level, and the totals."""

    folder: str = ""
    levels: tuple[tuple[tuple[int, int, str, str], ...], ...] = ()
    tokens: int = 0
    words: int = 0

    def open(self) -> Trie:
        """The trie, opened once per worker."""
        key = (self.folder, len(self.levels))
        if key not in _OPEN:
            _OPEN.clear()
            _OPEN[key] = Trie([_map_level(self.folder, level) for level in self.levels], self.tokens, self.words)
        return _OPEN[key]


def _mapped(folder: str, name: str) -> np.ndarray:
    """The bytes of a saved slice."""
    from pyarrow.fs import FileSystem, LocalFileSystem

    files, path = FileSystem.from_uri(folder)
    path = f"{path}/{name}.slice"
    if not isinstance(files, LocalFileSystem):
        # The first worker of an executor copies; a rename makes the file appear whole.
        copy = os.path.join(SparkFiles.getRootDirectory(), name)
        if not os.path.exists(copy):
            own = f"{copy}.{os.getpid()}"
            with files.open_input_stream(path, compression=None) as source, open(own, "wb") as out:
                while block := source.read(1 << 24):
                    out.write(block)
            os.replace(own, copy)
        path = copy
    return np.memmap(path, np.uint8, "r")


def _map_level(folder: str, saved: tuple[tuple[int, int, str, str], ...]) -> list[Slice]:
    slices, before = [], 0
    for first, count, name, parts in saved:
        body = _mapped(folder, name)
        arrays = {n: np.frombuffer(body, kind, size, at) for n, kind, at, size in json.loads(parts)}
        slices.append(Slice(first, before, arrays))
        before += count
    return slices


def _save(rows: DataFrame, build, count: int) -> tuple[tuple[int, int, str, str], ...]:
    """Build and save the slices of a level in parallel; returns what is in each, in order."""
    parts = max(1, -(-count // SLICE))
    built = rows.repartitionByRange(parts, "key").sortWithinPartitions("key").mapInPandas(build, _SAVED)
    return tuple(sorted(map(tuple, built.collect())))


def _counted(texts: DataFrame, keys) -> DataFrame:
    """Sum over all texts of what ``keys`` finds in a chunk: arrays of keys and counts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for hashes, text, _ in hashed_texts(batch["text"]):
                key, n = keys(hashes, text)
                yield pd.DataFrame({"key": key, "n": n})

    return texts.mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _words(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    begins = np.append(True, text[1:] != text[:-1])
    return _tally(hashes[~begins])


def _next_words(saved: SavedTrie, least: int):
    """Counter of the n-grams one longer than the trie's whose two parts are in it."""

    def keys(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        trie = saved.open()
        walk = Walk.begin(trie, hashes, text)
        common = walk.count >= least
        walk.number = np.where(common, walk.number, -1)
        for level in range(1, len(trie.levels)):
            walk.deepen(trie, level, text)
            common = walk.number >= 0
        context = walk.contexts(text)
        both = (context >= 0) & common
        return _tally(context[both] << 32 | walk.word[both])

    return keys


def train(texts: DataFrame, order: int = ORDER, least: int = MIN_COUNT) -> SavedTrie:
    """Count all of ``texts`` (column ``text``) and save the trie of the given order."""
    folder = job_dir(texts.sparkSession, "ngram-trie")
    counts = _written(_counted(texts, _words), f"{folder}/words")
    # The folder's full address, as workers need it.
    folder = counts.inputFiles()[0].rsplit("/", 2)[0]
    total = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    saved = SavedTrie(folder, (_save(counts, _word_slice(folder), total[1]),), total[0] or 0, total[1])
    for level in range(2, order + 1):
        kept = _written(_counted(texts, _next_words(saved, least)).filter(F.col("n") >= least), f"{folder}/{level}-grams")
        count = kept.count()
        kept = kept.withColumn("context", F.shiftright("key", 32))
        seen = kept.groupBy("context").agg(F.sum(F.col("n") - DISCOUNT).alias("seen"))
        slices = _save(kept.join(seen, "context"), _next_slice(folder, saved), count)
        saved = SavedTrie(folder, (*saved.levels, slices), saved.tokens, saved.words)
    return saved


def _written(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def score_texts(
    docs: DataFrame, saved: SavedTrie, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row: the id, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10 probabilities
    of the whole text by word frequency and by the n-gram model)."""
    kind = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = saved.open()
        for batch in batches:
            for hashes, text, part in hashed_texts(batch["text"]):
                walk = Walk.begin(trie, hashes, text)
                begins = np.append(True, text[1:] != text[:-1])
                tell = lambda x, t=text, b=begins: np.bincount(t, np.where(b, 0, x))
                base = tell(np.log10(walk.chance))
                for level in range(1, len(trie.levels)):
                    walk.deepen(trie, level, text)
                yield pd.DataFrame({
                    "id": batch["id"].iloc[part], "n_tokens": tell(1).astype(np.int64),
                    "n_known": tell(walk.count > 0).astype(np.int64), "base_score": base,
                    "score": tell(np.log10(walk.chance)),
                })

    schema = f"id {kind}, n_tokens long, n_known long, base_score double, score double"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        score, schema
    ).withColumnRenamed("id", id_col)


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER) -> DataFrame:
    """Scores of all rows by a model of those outside the held-out fold.

    Adds ``held_out`` and ``train_tokens`` to :func:`score_texts`. NULL and empty texts are the end mark
    alone. Repeated rows and NULL ids stay. Without training rows every word has
    probability one; an empty table gives an empty result."""
    held_out = fold(id_col, FOLDS) == HELD_OUT
    saved = train(docs.filter(~held_out).select(F.col(text_col).alias("text")), order)
    return score_texts(docs, saved, id_col, text_col).withColumn("held_out", held_out).withColumn(
        "train_tokens", F.lit(saved.tokens).cast("long")
    )
