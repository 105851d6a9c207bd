"""SimHash near-duplicates found through Golay-code keys.

A document's fingerprint is the 64-bit SimHash of its word shingles. Two
fingerprints link when they differ in at most three bits; linked documents
form components.

Comparing all pairs is avoided by fuzzy hash keys. The fingerprint is cut into
four 16-bit segments. Three differing bits cannot touch all four, so one segment
is equal in both. The other 48 bits hold two 23-bit words, and at least one of
these has at most one differing bit. The binary Golay code is perfect: every
23-bit word lies within three bits of exactly one codeword. Two words one bit apart
either share that codeword, or each lies four bits from the other's. So
indexing a document under its own codeword, and looking it up under its own
and the five codewords at distance four, never misses. Each key joins 16 exact
bits with a 12-bit codeword number, and every match is verified on all 64 bits.

Keys shared by many different fingerprints would give a number of pairs that grows
with the square of the group. Those keys are compared in blocks that
return only the links of a spanning forest, which leaves the components the same.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchpulse.llm.learning import free_name
from searchpulse.operators.graph import component_stars
from searchpulse.session import ensure_checkpoint_dir

MAX_BITS = 3
SHINGLE_WORDS = 3
SEED = 42
# Generator polynomial of the [23, 12] binary Golay code: x^11+x^10+x^6+x^5+x^4+x^2+1.
GOLAY_POLYNOMIAL = 0b110001110101
# Different fingerprints under one key beyond which the key is compared in blocks.
DENSE_KEY = 256
# Fingerprints on each side of one block comparison.
BLOCK = 4096


def simhash64(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer.

    A-Z is lower-cased and words are split at ASCII white space. Repeated
    shingles count each time. A text shorter than ``width`` words is one
    shingle; a text without words (or NULL) gives zero."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    width = min(width, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, len(words) - width + 1
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        chunk = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(chunk, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def simhash(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """Column form of :func:`simhash64`."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash64(t, width) for t in texts], dtype="int64")

    # Spark copies a deterministic function into the filters it derives, which would hash each text twice.
    return hashed.asNondeterministic()(text)


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words modulo the generator polynomial; zero for codewords."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GOLAY_POLYNOMIAL << (bit - 11)), rest)
    return rest


@cache
def _nearby() -> np.ndarray:
    """Per syndrome, six error patterns that lead to codewords: first the one of at most
    three bits, then, where that has three bits, the five of four bits. -1 fills the rest."""
    table = np.full((2048, 6), -1, np.int64)
    for size in range(5):
        patterns = np.array([sum(1 << i for i in c) for c in combinations(range(23), size)], np.int64)
        for syndrome, pattern in zip(_syndrome(patterns).tolist(), patterns.tolist(), strict=True):
            row = table[syndrome]
            if size < 4:
                row[0] = pattern
            elif int(row[0]).bit_count() == 3:
                row[np.argmax(row[1:] < 0) + 1] = pattern
    return table


def golay_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Keys of unsigned fingerprints, shape (n, 8, 6). Of each of the eight key
    kinds, the first key is the one to index by and all six are those to look up;
    -1 where a fingerprint has fewer."""
    out = np.full((len(fingerprints), 8, 6), -1, np.int64)
    table = _nearby()
    for exact in range(4):
        at = exact * 16
        same = (fingerprints >> np.uint64(at) & np.uint64(0xFFFF)).astype(np.int64)
        low = fingerprints & np.uint64((1 << at) - 1)
        high = fingerprints >> np.uint64(at + 15) >> np.uint64(1)
        rest = (low | high << np.uint64(at)).astype(np.int64)
        for half in range(2):
            word = rest >> (24 * half) & 0x7FFFFF
            errors = table[_syndrome(word)]
            codes = (word[:, None] ^ errors) >> 11
            kind = exact * 2 + half
            keys = kind << 28 | same[:, None] << 12 | codes
            out[:, kind] = np.where(errors < 0, -1, keys)
    return out


def _keys(fingerprint: Column, lookup: bool) -> Column:
    @F.pandas_udf("array<long>")
    def keyed(values: pd.Series) -> pd.Series:
        keys = golay_keys(values.to_numpy(np.int64).view(np.uint64))
        if not lookup:
            return pd.Series(list(keys[:, :, 0]))
        flat = keys.reshape(len(keys), -1)
        return pd.Series([row[row >= 0] for row in flat])

    return keyed(fingerprint)


def _forest(left: np.ndarray, right: np.ndarray, max_bits: int) -> np.ndarray:
    """Positions (left, right) of the links of a spanning forest over two blocks whose
    members link when at most ``max_bits`` apart."""
    near = np.stack([np.bitwise_count(x ^ right) <= max_bits for x in left])
    new_left, new_right = np.ones(len(left), bool), np.ones(len(right), bool)
    links = []
    for start in range(len(left)):
        frontier = np.array([start]) if new_left[start] else np.array([], int)
        new_left[start] = False
        while len(frontier):
            reached = np.flatnonzero(near[frontier].any(axis=0) & new_right)
            new_right[reached] = False
            links.append(np.stack([frontier[near[np.ix_(frontier, reached)].argmax(axis=0)], reached], 1))
            frontier = np.flatnonzero(near[:, reached].any(axis=1) & new_left)
            new_left[frontier] = False
            links.append(np.stack([frontier, reached[near[np.ix_(frontier, reached)].argmax(axis=1)]], 1)
                         if len(frontier) else np.empty((0, 2), int))
    return np.concatenate(links)


def _dense_links(index: DataFrame, lookup: DataFrame, dense: DataFrame, max_bits: int) -> DataFrame:
    """Links under keys with many fingerprints, from block comparisons."""
    blocks = F.ceil(F.col("n") / BLOCK)

    def dealt(df: DataFrame, mine: str, other: str) -> DataFrame:
        """Rows dealt to blocks of their own side, once for each block of the other side."""
        return df.join(dense, "key").select(
            F.col("key").alias(f"key_{mine}"), F.col("fp").alias(f"fp_{mine}"),
            F.pmod(F.xxhash64("fp"), blocks).alias(f"{mine}_{mine}"),
            F.explode(F.sequence(F.lit(0).cast("long"), (blocks - 1).cast("long"))).alias(f"{other}_{mine}"),
        )

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        x, y = (np.unique(d.to_numpy(np.int64).view(np.uint64)) for d in (a["fp_i"], b["fp_j"]))
        pairs = _forest(x, y, max_bits) if len(x) and len(y) else np.empty((0, 2), int)
        return pd.DataFrame({"a": x[pairs[:, 0]].view(np.int64), "b": y[pairs[:, 1]].view(np.int64)})

    left, right = dealt(index, "i", "j"), dealt(lookup, "j", "i")
    return left.groupBy("key_i", "i_i", "j_i").cogroup(right.groupBy("key_j", "i_j", "j_j")).applyInPandas(
        compare, "a long, b long"
    )


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints (column ``fp``, long) that differ
    in at most three bits. Every link is there, but for dense groups, which keep the
    links of a spanning forest; components are exact."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find pairs of at most {MAX_BITS} differing bits")
    index = fingerprints.select("fp", F.explode(_keys(F.col("fp"), False)).alias("key"))
    lookup = fingerprints.select("fp", F.explode(_keys(F.col("fp"), True)).alias("key"))
    dense = index.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter(
        F.col("n") > DENSE_KEY
    ).checkpoint(eager=True)
    some = not dense.isEmpty()
    sparse = index.join(dense, "key", "left_anti") if some else index
    links = lookup.withColumnRenamed("fp", "a").join(
        sparse.withColumnRenamed("fp", "b"), "key"
    ).filter(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    ).select("a", "b")
    if some:
        links = links.unionByName(_dense_links(index, lookup, dense, max_bits))
    return links


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """Per row of ``docs``: its id, ``fingerprint`` (long) and ``component_id``, the smallest
    id among all documents reachable through links (its own included).

    NULL, empty and word-free texts have fingerprint zero and link like any other.
    Rows with a NULL id take part; a component of only such rows has a NULL
    component_id. Repeated rows are returned as often as they occur. An empty table
    gives an empty result. Only the id and text columns are read."""
    ensure_checkpoint_dir(docs.sparkSession)
    hashed = docs.select(
        F.col(id_col).alias("id"), simhash(F.col(text_col), width).alias("fp")
    ).checkpoint(eager=True)
    distinct = hashed.groupBy("fp").agg(F.min("id").alias("id")).checkpoint(eager=True)
    stars = component_stars(fingerprint_links(distinct.select("fp"), max_bits)).select(
        F.col("a").alias("fp"), F.col("b").alias("root")
    )
    rooted = distinct.join(stars, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    components = rooted.join(least, "root").select("fp", "component_id")
    return hashed.join(components, "fp").select(
        F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id"
    )


def fingerprint_hex(fingerprint: Column) -> Column:
    """A fingerprint as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest id.

    Of repeated rows with that id and fingerprint one stays. A component whose ids are
    all NULL keeps one row. All columns are kept as they are."""
    found = near_duplicates(docs, id_col, text_col, width, max_bits)
    keep_id, keep_fp = free_name(docs, "_keep_id"), free_name(docs, "_keep_fp")
    keep = found.filter(F.col(id_col).eqNullSafe(F.col("component_id"))).groupBy(
        F.col("component_id").alias(keep_id)
    ).agg(F.min("fingerprint").alias(keep_fp))
    nameless = found.filter(F.col("component_id").isNull()).select(
        F.col("component_id").alias(keep_id), F.col("fingerprint").alias(keep_fp)
    ).distinct()
    keep = keep.filter(F.col(keep_id).isNotNull()).unionByName(nameless)
    own = free_name(docs, "_fp")
    marked = docs.withColumn(own, simhash(F.col(text_col), width))
    joined = marked.join(
        keep, marked[id_col].eqNullSafe(keep[keep_id]) & (marked[own] == keep[keep_fp]), "left_semi"
    )
    return joined.dropDuplicates([id_col, own]).drop(own)


__all__ = [
    "drop_near_duplicates", "fingerprint_hex", "fingerprint_links", "golay_keys",
    "near_duplicates", "simhash", "simhash64",
]
