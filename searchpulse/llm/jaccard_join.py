"""Near-duplicates by the Jaccard likeness of word shingles: a size-aware heavy-light set join.

A document is the set of its distinct five-word shingles, and two documents link when their sets are
at least 80 % alike. Equal sets are one class from the start. Shingles are ordered from rare to frequent,
so two sets that link must share one of the first fifth of their shingles, or any two of one more than that.

* *Light* (small) sets are found by enumeration: each is filed under every pair of its first shingles. Pairs of
  shingles are far rarer than single ones, but their number grows with the square of the set.
* *Heavy* (large) sets scan the inverted lists of their single first shingles instead.

The rarest shingle that two sets share must have enough others behind it in both sets. Entries that come too late for that pair
no sets, which spares most pairs under passages that many texts repeat.

The size that divides the two is the one with the least estimated cost. Every candidate is verified on the
whole sets.

Thousands of near-copies of one text would give millions of pairs that say nothing new. So sets are first
compared with one hub of their lists, the set that shares most with all others; after that, only sets that are not yet
in one component are compared with each other. This leaves the components exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchpulse.operators.graph import component_stars
from searchpulse.session import ensure_checkpoint_dir, job_dir

SHINGLE_WORDS = 5
LIKENESS = 80
# Shingles whose frequency the ordering knows; the others count as rare. Any order gives the same result.
KNOWN_SHINGLES = 1_000_000
KNOWN_FROM = 8
# Shingles counted together in a task before their counts are passed on.
COUNTED = 1 << 22
# Sizes up to which enumerating pairs is considered.
LIGHT_LIMIT = 64
# Size up to which a table is sent to all executors instead of being shuffled with the texts.
BROADCAST_BYTES = 32 << 20
# Hubs that a group of near-copies is compared with in one turn.
HUBS = 8
# How often a turn with hubs moves the lists between executors, texts to verify included.
TURN_COST = 8
# Members of one inverted list compared in one block.
BLOCK = 1024

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_PIECE = 1 << 17


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, _PIECE), _powers(pow(_BASE, -1, 1 << 64), _PIECE)
_PLACES = _powers(0x85EBCA77C2B2AE63, 64)[1:]


def _mixed(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


def _word_hashes(raw: np.ndarray) -> np.ndarray:
    """64-bit hash of each word, from running sums of a polynomial over the bytes."""
    gap = np.ones(len(raw) + 2, bool)
    gap[1:-1] = _SPACE[raw]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    start, end = edges[::2], edges[1::2]
    found, at = np.empty(len(start), np.uint64), 0
    while at < len(start):
        # As many words as fit in a piece, and one at least.
        to = max(int(np.searchsorted(end, start[at] + _PIECE, "right")), at + 1)
        piece = raw[start[at] : end[to - 1]].astype(np.uint64) + np.uint64(1)
        long = len(piece) > _PIECE
        up = _powers(_BASE, len(piece)) if long else _UP[: len(piece)]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(piece * up, dtype=np.uint64)])
        begin = start[at:to] - start[at]
        found[at:to] = (sums[end[at:to] - start[at]] - sums[begin]) * _DOWN[begin]
        at = to
    return _mixed(found)


def shingle_set(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles of ``width`` words (at most 63).

    A-Z is lower-cased and words are split at ASCII white space. A text with fewer words is one shingle;
    a text without words (or NULL) has none."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    words = _word_hashes(raw)
    if not len(words):
        return words
    used = min(width, len(words))
    total = np.full(len(words) - used + 1, used, np.uint64)
    for place in range(used):
        total += words[place : place + len(total)] * _PLACES[place]
    total = np.sort(_mixed(total))
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


def _key(hashes: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(hashes.tobytes())


def _frequent(texts: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and in about how many different sets each occurs.

    Tasks count all shingles of all texts; counts of one are not passed on."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen, size = [], set(), 0

        def flush() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate([*held, np.empty(0, np.uint64)]), return_counts=True)
            held.clear()
            seen.clear()
            often = counts > 1
            return pa.RecordBatch.from_arrays([values[often].view(np.int64), counts[often]], ["shingle", "n"])

        for batch in batches:
            for text in batch.column(0):
                hashes = shingle_set(text.as_py(), width)
                key = _key(hashes)
                if key not in seen:
                    seen.add(key)
                    held.append(hashes)
                    size += len(hashes)
                if size >= COUNTED:
                    yield flush()
                    size = 0
        yield flush()

    top = texts.mapInArrow(counted, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).filter(
        F.col("n") >= KNOWN_FROM
    ).orderBy(F.desc("n"), "shingle").limit(KNOWN_SHINGLES).toArrow()
    values, counts = (top.column(c).to_numpy() for c in ("shingle", "n"))
    order = np.argsort(values.view(np.uint64))
    return values.view(np.uint64)[order], counts[order]


def _keys(docs: DataFrame, width: int) -> DataFrame:
    """Per row: ``id``, ``key`` and size ``n`` of its set. Hashing twice costs less than storing the sets of all rows."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes = [], []
            for text in batch.column("text"):
                hashes = shingle_set(text.as_py(), width)
                keys.append(_key(hashes))
                sizes.append(len(hashes))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(keys, pa.binary()), pa.array(sizes, pa.int32())], ["id", "key", "n"]
            )

    return docs.mapInArrow(keyed, f"id {docs.schema['id'].dataType.simpleString()}, key binary, n int")


def _least_overlap(n: Column | int, likeness: int) -> Column:
    """Shingles that a set of ``n`` shares at least with any set it links to."""
    return F.ceil(n * likeness / F.lit(100.0)).cast("int")


def _sets(docs: DataFrame, width: int, likeness: int) -> DataFrame:
    """Per row: ``id``, ``text_hash``, ``key`` and size ``n`` of its set, ``first`` (its rarest shingles, rarest
    first) and ``scan``, the length of the lists that those lead to."""
    known, weight = _frequent(docs.select("text"), width)
    shared = docs.sparkSession.sparkContext.broadcast((known, weight))

    def prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weight = shared.value
        for batch in batches:
            keys, sizes, first, scans = [], [], [], []
            for text in batch.column("text"):
                hashes = shingle_set(text.as_py(), width)
                used = len(hashes) + (-len(hashes) * likeness // 100) + 2
                frequency = np.zeros(len(hashes), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    frequency = np.where(known[at] == hashes, weight[at], 0)
                order = np.argsort(frequency, kind="stable")[:used]
                keys.append(_key(hashes))
                sizes.append(len(hashes))
                first.append(hashes[order].view(np.int64))
                scans.append(int(frequency[order[:-1]].sum()))
            lists = pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum([len(f) for f in first], dtype=np.int64)]).astype(np.int32),
                np.concatenate([*first, np.empty(0, np.int64)]),
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_hash"), pa.array(keys, pa.binary()), pa.array(sizes, pa.int32()),
                 lists, pa.array(scans, pa.int64())], ["id", "text_hash", "key", "n", "first", "scan"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        prepared, f"id {kind}, text_hash long, key binary, n int, first array<long>, scan long"
    )


def _pairs_of(n: int, likeness: int) -> int:
    first = n + (-n * likeness // 100) + 2
    return first * (first - 1) // 2


def light_below(sets: DataFrame, likeness: int = LIKENESS) -> int:
    """The size under which enumerating pairs of shingles costs less than scanning lists of single ones.

    The cost of the one is the number of pairs, that of the other the length of the lists scanned."""
    if likeness < 67:
        # Different sets may then link over a single shingle, which no pair finds.
        return 0
    sizes = sets.filter(F.col("n").between(1, LIGHT_LIMIT)).groupBy("n").agg(
        F.count(F.lit(1)).alias("sets"), F.sum("scan").alias("scan")
    ).collect()
    gain, best, bound = 0, 0, 0
    for row in sorted(sizes):
        gain += row["scan"] - row["sets"] * _pairs_of(row["n"], likeness)
        if gain > best:
            best, bound = gain, row["n"] + 1
    return bound


def _needed(n: Column, m: Column, likeness: int) -> Column:
    """Shingles that sets of ``n`` and ``m`` share at least if they link."""
    return F.ceil((n + m) * likeness / F.lit(100.0 + likeness) - 1e-9)


def _postings(sets: DataFrame, likeness: int) -> DataFrame:
    """``entry`` (a shingle or a pair of shingles), ``set``, ``n``, ``place`` and ``central`` wherever several sets share the entry.

    ``place`` counts the shingles that the set has before the entry, the first of a pair left out. ``central`` is the
    mean length of the set's lists: near-copies with few changes of their own have the highest."""
    bound = light_below(sets, likeness)
    sets = sets.withColumn("central", (F.col("scan") / F.size("first")).cast("int"))
    scanned = sets.filter(F.col("n") >= bound * likeness // 100).select(
        F.posexplode(F.slice("first", F.lit(1), F.greatest(F.size("first") - 1, F.lit(1)))).alias("place", "entry"),
        "set", "n", "central",
    )
    every = lambda b, i: F.transform(F.slice("first", F.lit(1), i), lambda a: F.struct(
        (i - 1).alias("place"), F.xxhash64(F.least(a, b), F.greatest(a, b)).alias("entry")
    ))
    pairs = sets.filter(F.col("n") < bound).select(
        F.inline(F.flatten(F.transform("first", every))), "set", "n", "central"
    )
    filed = scanned.unionByName(pairs)
    return filed.withColumn("length", F.count(F.lit(1)).over(Window.partitionBy("entry"))).filter(F.col("length") > 1)


def _close(a: str, b: str, likeness: int) -> Column:
    """Sizes that allow a link."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * likeness


def _promising(likeness: int) -> Column:
    """Whether sets of ``n`` and ``m`` shingles that share ``shared`` of their first ones may link.

    What lies beyond the first ones of one set is all that can be shared besides. Light sets are
    filed under pairs, whose number says less, so they always pass."""
    rest = F.greatest(_least_overlap(F.col("n"), likeness), _least_overlap(F.col("m"), likeness)) - 1
    return (F.least("n", "m") < LIGHT_LIMIT) | (F.col("shared") + rest >= _needed(F.col("n"), F.col("m"), likeness))


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, width: int, likeness: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose whole sets are alike enough.

    Texts travel to the pairs, not their hashes: they are shorter, and one hub's text repeated for many sets
    compresses to little."""
    spark = pairs.sparkSession
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct().join(
        sets.select("set", "text_hash"), "set"
    ).checkpoint(eager=True)
    few = wanted.count() * 32 <= BROADCAST_BYTES
    folder = job_dir(spark, "jaccard-join")
    docs.select(F.xxhash64("text").alias("text_hash"), "text").join(
        F.broadcast(wanted) if few else wanted, "text_hash"
    ).groupBy("set").agg(F.first("text").alias("text")).write.option("compression", "zstd").parquet(folder)
    texts = spark.read.parquet(folder)

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for s, t in zip(batch.column("s"), batch.column("t"), strict=True):
                one, other = shingle_set(s.as_py(), width), shingle_set(t.as_py(), width)
                both = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(both * 100 >= (len(one) + len(other) - both) * likeness)
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return pairs.join(texts.select(F.col("set").alias("b"), F.col("text").alias("t")), "b").join(
        texts.select(F.col("set").alias("a"), F.col("text").alias("s")), "a"
    ).select("a", "b", "s", "t").mapInArrow(alike, "a long, b long")


def _hub_pairs(postings: DataFrame, turn: int, likeness: int) -> DataFrame:
    """Each set with the hubs that it shares most entries with. Every list has one hub a turn: first its most central set, then
    any. Lists of the same sets have one of a few, so that a set far from one hub can still link to the next."""
    chance = F.xxhash64("set", F.lit(turn), F.pmod("entry", F.lit(HUBS)))
    hubs = postings.groupBy("entry").agg(
        F.max_by(F.struct("set", "n", "component"), F.struct(F.lit(0) if turn else F.col("central"), chance)).alias("hub")
    )
    met = postings.join(hubs, "entry").filter(F.col("component") != F.col("hub.component")).select(
        F.col("set").alias("a"), F.col("hub.set").alias("b"), "n", F.col("hub.n").alias("m")
    ).filter(_close("n", "m", likeness)).groupBy("a", "b", "n", "m").agg(F.count(F.lit(1)).alias("shared"))
    order = Window.partitionBy("a").orderBy(F.desc("shared"), "b")
    # A hub stands for about one in so many of the entries that it shares with a set.
    likely = met.withColumn("shared", F.col("shared") * HUBS).filter(_promising(likeness))
    return likely.withColumn("place", F.row_number().over(order)).filter(
        F.col("place") <= HUBS
    ).select("a", "b")


def _leads(likeness: int) -> Column:
    """Whether the first shingle that a set shares with a linked one of its size or more can be this entry."""
    return F.col("place") <= F.col("n") - _needed(F.col("n"), F.col("n"), likeness)


def _open_pairs(postings: DataFrame, likeness: int) -> DataFrame:
    """All pairs of sets that may link and are not in one component. Long lists are dealt to blocks.

    The first shingle that two linked sets share has enough others behind it in both. So the frequent shingles
    at the end of a set's first ones lead to no set that has them at the end, too."""
    blocks = F.ceil(F.col("length") / BLOCK).cast("int")
    left = postings.filter(_leads(likeness)).select(
        "entry", F.col("set").alias("a"), "n", F.col("place").alias("i"), F.col("component").alias("of_a"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"),
    )
    right = postings.select(
        "entry", F.col("set").alias("b"), F.col("n").alias("m"), F.col("place").alias("j"), F.col("component").alias("of_b"),
        F.pmod(F.xxhash64("set"), blocks).cast("int").alias("block"),
    )
    needed = _needed(F.col("n"), F.col("m"), likeness)
    ordered = (F.col("n") < F.col("m")) | ((F.col("n") == F.col("m")) & (F.col("a") < F.col("b")))
    return left.join(right, ["entry", "block"]).filter(
        ordered & (F.col("of_a") != F.col("of_b")) & _close("n", "m", likeness)
        & (F.col("i") <= F.col("n") - needed) & (F.col("j") <= F.col("m") - needed)
    ).select("a", "b").distinct()


def _sharing(pairs: DataFrame, sets: DataFrame, likeness: int) -> DataFrame:
    """The ``pairs`` whose first shingles have enough in common.

    What lies beyond the first ones of one set is all that can be shared besides."""
    side = lambda name, n, first: sets.select(F.col("set").alias(name), F.col("n").alias(n), F.col("first").alias(first))
    rest = F.greatest(F.col("n") - F.size("s"), F.col("m") - F.size("t"))
    shared = F.size(F.array_intersect("s", "t"))
    return pairs.join(side("a", "n", "s"), "a").join(side("b", "m", "t"), "b").filter(
        shared + rest >= _needed(F.col("n"), F.col("m"), likeness)
    ).select("a", "b")


def _open_count(postings: DataFrame) -> int:
    """Pairs under the entries whose sets are in different components."""
    parts = postings.groupBy("entry", "component").agg(F.count(F.lit(1)).cast("double").alias("c"))
    lists = parts.groupBy("entry").agg((F.pow(F.sum("c"), 2) - F.sum(F.pow("c", F.lit(2)))).alias("open"))
    return int((lists.agg(F.sum("open")).first()[0] or 0) / 2)


def _components(sets: DataFrame, docs: DataFrame, width: int, likeness: int) -> DataFrame:
    """Per set in a component with others: ``set`` and ``component``, the least set in it."""
    postings = _postings(sets, likeness).withColumn("component", F.col("set")).checkpoint(eager=True)
    filed, links, stars, turn, useful = postings.count(), None, None, 0, True
    while left := _open_count(postings):
        # Hubs for as long as they link many sets and comparing the rest pair by pair would cost more than another turn.
        last = left <= filed * (TURN_COST if turn else 1) or not useful
        pairs = _sharing(_open_pairs(postings, likeness), sets, likeness) if last else _hub_pairs(postings, turn, likeness)
        pairs = pairs.checkpoint(eager=True)
        found = _verified(pairs, sets, docs, width, likeness).checkpoint(eager=True)
        useful = found.count() * 10 > pairs.count()
        links = found if links is None else links.unionByName(found)
        stars = component_stars(links).select(F.col("a").alias("set"), F.col("b").alias("least"))
        if last:
            break
        postings = postings.join(stars, "set", "left").withColumn("component", F.coalesce("least", "set")).drop(
            "least"
        ).checkpoint(eager=True)
        turn += 1
    if stars is None:
        stars = sets.select("set", F.col("set").alias("least")).limit(0)
    return stars.withColumnRenamed("least", "component")


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    width: int = SHINGLE_WORDS, likeness: int = LIKENESS,
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles`` (size of its set) and ``component_id``, the smallest id among all
    documents reachable through links (its own included). ``likeness`` is in percent.

    NULL, empty and word-free texts have no shingles, link with nothing and are their own component. Very long
    texts are compared whole. Repeated rows are returned as often as they occur. Rows with a NULL id take
    part; a component of only such rows has a NULL component_id. An empty table gives an empty result. Only the id and text
    columns are read, so other columns may have any name."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sets = _sets(texts, width, likeness).filter(F.col("n") > 0).groupBy("key").agg(
        F.min("id").alias("id"), F.min("text_hash").alias("text_hash"), F.first("n").alias("n"),
        F.first("first").alias("first"), F.min("scan").alias("scan"),
    ).withColumn("set", F.monotonically_increasing_id()).checkpoint(eager=True)
    found = _components(sets, texts, width, likeness)
    placed = sets.select("key", "set", "id").join(found, "set", "left").withColumn(
        "component", F.coalesce("component", "set")
    )
    least = placed.groupBy("component").agg(F.min("id").alias("least"))
    classes = placed.join(least, "component").select("key", "least")
    return _keys(texts, width).join(classes, "key", "left").select(
        F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("least")).alias("component_id"),
    )
