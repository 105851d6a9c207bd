"""Packing documents into training sequences with a grouping genetic algorithm.

Documents become token ids, and only those longer than a sequence are cut.
Pieces that fill a sequence stand alone; the others are dealt into shards of bounded
size, and several islands evolve packings of each shard. A packing is a set of bins.
Crossover injects whole well-filled bins of one parent into another, removes the bins that
hold the same documents, and best-fits the displaced documents. After each epoch
the best packings of a shard's islands migrate to all of them. An island stops once it
reaches the lower bound, the total length divided by the sequence length. The emptiest
sequences of all shards are then packed once more together.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchpulse.session import ensure_checkpoint_dir

SEQUENCE = 4096
END_ID = 1
SHARD_PIECES = 10_000
ISLANDS = 3
EPOCHS = 2
POPULATION = 5
GENERATIONS = 10
CACHE_WORDS = 250_000
# Lower-case letters of ASCII and Latin-1 in UTF-8, which normalisation leaves alone, and a stop.
PLAIN_WORD = re.compile(rb"((?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+)([.,]?)")
# Byte-level merges spell each byte as one character: its Latin-1 one, or a stand-in if that is not printable.
STAND_INS = {**{byte: byte + 162 for byte in range(127, 161)}, 173: 323}


class WordCache(dict[bytes, bytes]):
    """Token ids of white-space separated words, as little-endian 32-bit bytes.

    The tokenizer ignores case and white space and no merge crosses a space, so a text's ids are
    those of its words in turn. A word is encoded when it is first looked up. One of lower-case
    letters needs no normalising or splitting and goes straight to the merges; a full stop or comma
    behind it is encoded apart."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        plain = PLAIN_WORD.fullmatch(word)
        if plain and plain[2]:
            found = self[plain[1]] + self[plain[2]]
        else:
            if plain:
                letters = word.decode("latin-1")
                ids = [t.id for t in self.merges.tokenize(letters if word.isascii() else letters.translate(STAND_INS))]
            else:
                ids = self.tokenizer.encode(word.decode("utf-8"), add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        self[word] = found
        return found

    def ids(self, text: str | None) -> bytes:
        """All ids of a text."""
        raw = text.encode("utf-8", "replace") if text else b""
        if b"<|" not in raw:  # names of special tokens depend on case
            raw = raw.lower()
        words = raw.split()
        parts = []
        for at in range(0, len(words), CACHE_WORDS):
            if len(self) > CACHE_WORDS:
                self.clear()
            parts.append(b"".join(map(self.__getitem__, words[at : at + CACHE_WORDS])))
        return b"".join(parts)


def token_pieces(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", length: int = SEQUENCE
) -> DataFrame:
    """Token ids of every document followed by the end id, cut into pieces of at most ``length``.

    Columns: the id, ``piece`` (from 0), ``start``, ``length`` and ``ids`` (little-endian unsigned
    32-bit). NULL and empty texts are the end id alone. ``tokenizer`` is a file that every
    executor has, such as one that comes with the installation."""
    end = np.array([END_ID], "<u4").tobytes()
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache = WordCache(tokenizer)
        for batch in batches:
            rows, size = [], 0
            for key, text in zip(batch["id"], batch["text"], strict=True):
                ids = cache.ids(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    rows.append((key, piece, at // 4, len(part) // 4, part))
                    size += len(part)
                if size > 1 << 22:
                    yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids"])
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids"])

    schema = f"id {kind}, piece int, start long, length long, ids binary"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        cut, schema
    ).withColumnRenamed("id", id_col)


Bins = list[list[int]]


class Packer:
    """Packings of one shard's pieces; all methods work on positions in ``sizes``."""

    def __init__(self, sizes: np.ndarray, length: int, seed: int) -> None:
        self.sizes, self.length = sizes.tolist(), length
        self.rng = np.random.default_rng(seed)
        self.bound = -(-int(sizes.sum()) // length)

    def best_fit(self, bins: Bins, items: Iterable[int]) -> Bins:
        """Put each item, longest first, into the bin that it fills best, else a new one."""
        sizes, rooms, open_ = self.sizes, {}, 0
        for b in bins:
            room = self.length - sum(sizes[i] for i in b)
            rooms.setdefault(room, []).append(b)
            open_ |= 1 << room
        for i in sorted(items, key=sizes.__getitem__, reverse=True):
            size = sizes[i]
            fits = open_ >> size
            if fits:
                room = size + (fits & -fits).bit_length() - 1
                same = rooms[room]
                target = same.pop()
                if not same:
                    open_ ^= 1 << room
            else:
                room, target = self.length, []
                bins.append(target)
            target.append(i)
            left = room - size
            rooms.setdefault(left, []).append(target)
            open_ |= 1 << left
        return bins

    def fill(self, b: list[int]) -> int:
        return sum(self.sizes[i] for i in b)

    def fitness(self, bins: Bins) -> tuple[int, float]:
        """Fewer bins first, then fuller ones."""
        return -len(bins), sum((self.fill(b) / self.length) ** 2 for b in bins)

    def cross(self, one: Bins, other: Bins) -> Bins:
        """Inject some of the best-filled bins of ``other`` whole into ``one``."""
        ranked = sorted(other, key=self.fill, reverse=True)[: max(1, len(other) * 2 // 3)]
        chosen = [ranked[i] for i in self.rng.permutation(len(ranked))[: max(1, len(ranked) // 2)]]
        injected = {i for b in chosen for i in b}
        kept, displaced = [list(b) for b in chosen], []
        for b in one:
            if injected.isdisjoint(b):
                kept.append(list(b))
            else:
                displaced += [i for i in b if i not in injected]
        return self.mutate(kept, displaced)

    def mutate(self, bins: Bins, displaced: list[int]) -> Bins:
        """Dissolve the emptiest bins and a few others, and best-fit their documents."""
        order = sorted(range(len(bins)), key=lambda k: self.fill(bins[k]))
        drop = {*order[:3], *self.rng.integers(0, len(bins), 3).tolist()} if bins else set()
        displaced = displaced + [i for k in drop for i in bins[k]]
        return self.best_fit([b for k, b in enumerate(bins) if k not in drop], displaced)

    def evolve(self, migrants: list[Bins]) -> Bins:
        """One epoch of an island; returns its best packing."""
        people = [*migrants, self.best_fit([], range(len(self.sizes)))][:POPULATION]
        while len(people) < POPULATION and len(people[0]) > self.bound:
            some = self.rng.permutation(len(self.sizes))
            half = len(some) // 2
            people.append(self.best_fit(self.best_fit([], some[:half].tolist()), some[half:].tolist()))
        people.sort(key=self.fitness, reverse=True)
        for _ in range(GENERATIONS):
            if len(people[0]) <= self.bound:
                break
            one, other = self.rng.permutation(len(people))[:2]
            people.append(self.cross(people[one], people[other]))
            people = sorted(people, key=self.fitness, reverse=True)[:POPULATION]
        return people[0]


def _encode_bins(bins: Bins, count: int) -> bytes:
    owner = np.zeros(count, "<i4")
    for k, b in enumerate(bins):
        owner[b] = k
    return owner.tobytes()


def _decode_bins(owner: bytes) -> Bins:
    bins: dict[int, list[int]] = {}
    for i, k in enumerate(np.frombuffer(owner, "<i4").tolist()):
        bins.setdefault(k, []).append(i)
    return list(bins.values())


def _evolve_shards(pieces: DataFrame, length: int) -> DataFrame:
    """``row``, ``length``, ``shard`` and ``bin`` of each piece; ``pieces`` has row and length."""
    count = pieces.count()
    shards = max(1, -(-count // SHARD_PIECES))
    dealt = pieces.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"))
    state = dealt.groupBy("shard").agg(
        F.sort_array(F.collect_list(F.struct("length", "row"))).alias("items")
    ).withColumn("migrants", F.array().cast("array<binary>"))

    @F.pandas_udf("binary")
    def epoch(lengths: pd.Series, migrants: pd.Series, seed: pd.Series) -> pd.Series:
        found = []
        for sizes, others, s in zip(lengths, migrants, seed, strict=True):
            packer = Packer(np.asarray(sizes, np.int64), length, int(s) % (1 << 32))
            found.append(_encode_bins(packer.evolve([_decode_bins(o) for o in others]), len(sizes)))
        return pd.Series(found)

    for number in range(EPOCHS):
        islands = state.withColumn("island", F.explode(F.sequence(F.lit(1), F.lit(ISLANDS)))).repartition(
            min(shards * ISLANDS, 2000), "shard", "island"
        )
        evolved = islands.withColumn(
            "best", epoch(F.col("items.length"), "migrants", F.xxhash64("shard", "island", F.lit(number)))
        )
        state = evolved.groupBy("shard").agg(
            F.first("items").alias("items"), F.collect_list("best").alias("migrants")
        )
        ensure_checkpoint_dir(pieces.sparkSession)
        state = state.checkpoint(eager=True)

    @F.pandas_udf("array<int>")
    def fewest(migrants: pd.Series) -> pd.Series:
        best = [min((np.frombuffer(o, "<i4") for o in m), key=lambda b: b.max(initial=0)) for m in migrants]
        return pd.Series(best)

    return state.withColumn("bins", fewest("migrants")).select(
        "shard", F.explode(F.arrays_zip("items", "bins")).alias("x")
    ).select(F.col("x.items.row").alias("row"), F.col("x.items.length").alias("length"), "shard", F.col("x.bins").alias("bin"))


def place(pieces: DataFrame, length: int = SEQUENCE) -> DataFrame:
    """``row``, ``sequence_id`` and ``offset`` of each piece, in as few sequences as it finds.

    ``pieces`` has a unique ``row`` (long) and ``length`` from 1 to ``length``, and gives the same
    rows each time it is read. An empty table gives an empty result."""
    whole = pieces.filter(F.col("length") == length).select(
        "row", (F.col("row") * 4).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    first = _evolve_shards(pieces.filter(F.col("length") < length), length)
    bins = first.groupBy("shard", "bin").agg(F.sum("length").alias("fill"), F.min("row").alias("key"))
    # Each shard leaves a few sequences with room; those of all shards are packed again.
    marked = first.join(bins, ["shard", "bin"]).withColumn("loose", F.col("fill") < length * 0.98)
    ensure_checkpoint_dir(pieces.sparkSession)
    marked = marked.checkpoint(eager=True)
    again = _evolve_shards(marked.filter("loose").select("row", "length"), length)
    keys = again.groupBy("shard", "bin").agg(F.min("row").alias("key"))
    packed = marked.filter("not loose").select("row", "length", (F.col("key") * 4 + 1).alias("sequence_id")).unionByName(
        again.join(keys, ["shard", "bin"]).select("row", "length", (F.col("key") * 4 + 2).alias("sequence_id"))
    )
    # A sequence holds at most ``length`` pieces, so these groups are bounded.
    ends = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("row", "length"))).alias("p"))
    offsets = ends.select("sequence_id", F.posexplode("p").alias("i", "x"), "p").select(
        F.col("x.row").alias("row"), "sequence_id",
        F.aggregate(F.slice("p", F.lit(1), F.col("i")), F.lit(0).cast("long"), lambda a, x: a + x["length"]).alias("offset"),
    )
    return whole.unionByName(offsets)


def pack_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", length: int = SEQUENCE, *extra
) -> DataFrame:
    """Pieces of all documents with their place: the id, ``piece``, ``start``, ``length``,
    ``sequence_id``, ``offset`` and the columns ``extra``, made from ``ids``.

    Every row of ``docs`` is packed, repeated rows and NULL ids included. Without ``extra`` the
    ids themselves are not kept; see :func:`packed_sequences` for them."""
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer, id_col, text_col, length).select(
        id_col, "piece", "start", "length", *extra
    ).withColumn("row", F.monotonically_increasing_id()).checkpoint(eager=True)
    return pieces.join(place(pieces.select("row", "length"), length), "row").drop("row")


def packed_sequences(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", length: int = SEQUENCE) -> DataFrame:
    """The training sequences: ``sequence_id`` and ``ids`` (array of int), documents in order of offset."""
    placed = pack_documents(docs, tokenizer, id_col, text_col, length, F.col("ids"))
    joined = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("p"))

    @F.pandas_udf("array<int>")
    def unpacked(parts: pd.Series) -> pd.Series:
        return parts.map(lambda ids: np.frombuffer(b"".join(ids), "<u4").astype(np.int32))

    return joined.select("sequence_id", unpacked(F.col("p.ids")).alias("ids"))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
