"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

One tokenizer is a byte-level BPE, the other a SentencePiece model; both mark a word's first token with the space
before it. Each encodes every whole text. The bytes at which tokens of both end split a text into groups, and many
texts are aligned at once, as their tokens stand one after the other.

The pairs of linked tokens are counted over all documents in Spark, and every document then learns how usual its links are.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchpulse.session import ensure_checkpoint_dir, job_dir

# Tokens of a text that are aligned at once: longer texts are cut into windows where tokens of both sides end.
WINDOWS = 100_000
# Tokens of several texts aligned at once.
TOGETHER = 20_000
# Token pairs counted at once.
PAIRS = 1 << 22
# Pairs whose counts are sent to the workers at once; more take another pass.
KNOWN_PAIRS = 1 << 22
# How the byte-level tokenizer parts a text before it merges.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE_MARK = "▁"

# Groups as text, links as unsigned 32-bit a << 16 | b, and the numbers of tokens and groups.
Aligned = tuple[bytes, bytes, int, int, int]
# Numbers of tokens and groups, digest of the groups, and links.
Total = tuple[int, int, int, str, bytes]


def _digits() -> tuple[np.ndarray, np.ndarray]:
    """Every 16-bit id in decimal, in six bytes of which the last is free, and the places it takes with that one."""
    ids = np.arange(1 << 16)
    powers = 10 ** np.arange(4, -1, -1)
    digits = ids[:, None] // powers % 10 + ord("0")
    digits[(ids[:, None] < powers) & (powers > 1)] = 0
    return np.pad(digits, ((0, 0), (0, 1))).astype(np.uint8), (digits > 0).sum(1) + 1


DIGITS, PLACES = _digits()


def align(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, cuts: np.ndarray) -> list[Aligned]:
    """Groups between shared ends, and links between tokens whose bytes overlap, of each window.

    ``cuts`` are the bytes at which the windows end, where tokens of both sides end too."""
    at_a, at_b = np.zeros(cuts[-1] + 1, bool), np.zeros(cuts[-1] + 1, bool)
    at_a[a_ends], at_b[b_ends] = True, True
    ends = np.flatnonzero(at_a | at_b)
    at_a, at_b = at_a[ends], at_b[ends]
    both = at_a & at_b
    shared = ends[both]
    # The token of either side, and the group, that each end lies in.
    in_a, in_b, in_group = (np.cumsum(at) - at for at in (at_a, at_b, both))
    links = (a[in_a] << 16 | b[in_b]).astype("<u4")
    # A group's tokens of the one side stand before those of the other, each with the sign that follows it.
    a_after, b_after = in_a[both] + 1, in_b[both] + 1
    a_at = np.arange(len(a)) + np.concatenate([[0], b_after])[in_group[at_a]]
    b_at = np.arange(len(b)) + a_after[in_group[at_b]]
    order, signs = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    order[a_at], order[b_at] = a, b
    signs[a_at[a_after - 1]], signs[b_at[b_after - 1]] = ord("|"), ord(";")
    spelt = DIGITS[order]
    spelt[:, 5] = signs
    text = spelt[spelt > 0].tobytes()
    starts = np.concatenate([[0], np.cumsum(PLACES[order])])
    to_a, to_b, to_group, to_link = (np.searchsorted(e, cuts) + 1 for e in (a_ends, b_ends, shared, ends))
    packed, to_text = links.tobytes(), starts[to_a + to_b]
    count = lambda to: np.diff(to, prepend=0).tolist()
    t, k = [0, *to_text.tolist()], [0, *(to_link * 4).tolist()]
    return [
        (text[t[i] : t[i + 1] - 1], packed[k[i] : k[i + 1]], *n)
        for i, n in enumerate(zip(count(to_a), count(to_b), count(to_group), strict=True))
    ]


def byte_letters() -> dict[str, int]:
    """The character by which byte-level vocabularies spell each byte: its Latin-1 one where that is
    printable, else the next free one from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Aligner:
    """Both tokenizers, and the bytes of their tokens."""

    def __init__(self, byte_bpe: str, pieces: str) -> None:
        import sentencepiece
        import tiktoken

        letters = byte_letters()
        vocabulary = json.loads(Path(byte_bpe).read_text(encoding="utf-8"))
        special = {t["content"] for t in vocabulary["added_tokens"]}
        # In this vocabulary a token's id is also its rank among the merges.
        ranks = {bytes(letters[c] for c in t): i for t, i in vocabulary["model"]["vocab"].items() if t not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        names = self.b.id_to_piece(list(range(self.b.get_piece_size())))
        self.a_bytes = {i: t for t, i in ranks.items()}
        self.b_bytes = dict(enumerate(
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE_MARK, " ").encode()
            for i, p in enumerate(names)
        ))
        if max(*self.a_bytes, *self.b_bytes) >= 1 << 16:
            raise ValueError("token ids must fit in 16 bits")
        self.a_sizes, self.b_sizes = (
            np.array([len(of.get(i, b"")) for i in range(1 << 16)]) for of in (self.a_bytes, self.b_bytes)
        )

    def _windows(self, text: str | None) -> list[tuple[np.ndarray, np.ndarray]]:
        """The tokens of both for a whole text, cut into windows. There are none if it is empty or they don't spell it alike."""
        if not text:
            return []
        a, b, raw = self.a.encode_ordinary(f" {text}"), self.b.encode(text), f" {text}".encode()
        a = np.fromiter(a, np.int64, len(a))
        # The byte-level tokenizer can leave bytes out but not change them, so their number tells.
        if self.a_sizes[a].sum() != len(raw) or b"".join(map(self.b_bytes.__getitem__, b)) != raw:
            return []
        b = np.fromiter(b, np.int64, len(b))
        if len(a) <= WINDOWS:
            return [(a, b)]
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        to_a = np.searchsorted(a_ends, shared) + 1
        last = np.flatnonzero(np.diff(to_a // WINDOWS, append=-1))[:-1]
        return list(zip(np.split(a, to_a[last]), np.split(b, np.searchsorted(b_ends, shared[last]) + 1), strict=True))

    def _aligned(self, windows: list[tuple[np.ndarray, np.ndarray]]) -> list[Aligned]:
        if not windows:
            return []
        a, b = map(np.concatenate, zip(*windows, strict=True))
        a_ends = np.cumsum(self.a_sizes[a])
        return align(a, b, a_ends, np.cumsum(self.b_sizes[b]), a_ends[np.cumsum([len(w[0]) for w in windows]) - 1])

    def texts(self, texts: Iterable[str | None]) -> Iterator[Total]:
        """Tokens of both, groups, digest of the groups, and links of each whole text.

        A text without tokens, or which the tokenizers don't spell alike, has zeros and no digest."""
        held, size = [], 0
        for text in texts:
            held.append(self._windows(text))
            size += sum(len(a) for a, _ in held[-1])
            if size > TOGETHER:
                yield from self._held(held)
                held, size = [], 0
        yield from self._held(held)

    def _held(self, held: list[list[tuple[np.ndarray, np.ndarray]]]) -> Iterator[Total]:
        whole = iter(self._aligned([windows[0] for windows in held if len(windows) == 1]))
        for windows in held:
            yield _total([next(whole)] if len(windows) == 1 else (self._aligned([w])[0] for w in windows))


def _total(found: Iterable[Aligned]) -> Total:
    """One text's numbers, digest and links from those of its windows."""
    digest, links, totals = hashlib.sha256(), [], [0, 0, 0]
    for groups, linked, *numbers in found:
        digest.update(b";" + groups if links else groups)
        links.append(linked)
        totals = [total + n for total, n in zip(totals, numbers, strict=True)]
    return *totals, digest.hexdigest() if links else "", b"".join(links)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]]


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``count`` (documents that hold it linked) and ``best``: no pair of its first id has a higher count."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            every = np.sort(np.concatenate([*held, np.empty(0, np.uint32)]))
            starts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])[: len(every)])
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(every[starts].astype(np.int64)), pa.array(np.diff(np.append(starts, len(every))))], ["pair", "n"]
            )

        for batch in batches:
            for links in batch.column("links"):
                held.append(_distinct(np.frombuffer(links.as_py(), "<u4")))
                size += len(held[-1])
                if size > PAIRS:
                    yield flush()
                    size = 0
        yield flush()

    counts = aligned.select("links").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("count")
    ).checkpoint(eager=True)
    first = F.shiftright("pair", 16)
    highest = counts.groupBy(first.alias("a")).agg(F.max("count").alias("highest"))
    return counts.join(highest, first == F.col("a")).select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best")
    ).checkpoint(eager=True)


def _usual(aligned: DataFrame, known: pa.Table) -> DataFrame:
    """Per ``row``: ``n_best`` and ``count_sum`` over its links that are in ``known``."""
    known = known.sort_by("pair")
    shared = aligned.sparkSession.sparkContext.broadcast([known.column(c).to_numpy() for c in ("pair", "count", "best")])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = shared.value
        pairs = np.append(pairs, 1 << 32).astype(np.uint64)
        counts, best = np.append(counts, 0), np.append(best, False)
        for batch in batches:
            found = []
            for links in batch.column("links"):
                wanted = np.frombuffer(links.as_py(), "<u4").astype(np.uint64)
                at = np.searchsorted(pairs, wanted)
                at = at[pairs[at] == wanted]
                found.append((int(best[at].sum()), int(counts[at].sum())))
            sums = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(sums[:, 0]), pa.array(sums[:, 1])], ["row", "n_best", "count_sum"]
            )

    return aligned.select("row", "links").mapInArrow(summed, "row long, n_best long, count_sum long")


def align_documents(
    docs: DataFrame, tokenizers: str, id_col: str = "doc_id", text_col: str = "text",
    byte_bpe: str = "byte_bpe_50k.json", pieces: str = "piece_bpe_32k.model",
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links that are
    the most usual of their first token), ``count_sum`` (over the links, how many documents hold the pair) and ``groups_sha256``.

    ``tokenizers`` is a folder that every executor has. Groups are spelt ``a1,a2|b1;a3|b2``. NULL and empty texts, and
    those that a tokenizer changes, have no tokens: zeros and an empty digest. Very long texts are aligned whole.
    Repeated rows stay, rows with a NULL id too, and each counts as a document. An empty table gives an
    empty result. Only the id and text columns are read, so other columns may have any name."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = Path(tokenizers)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(str(folder / byte_bpe), str(folder / pieces))
        for batch in batches:
            found, start, size = [], 0, 0
            for at, total in enumerate(aligner.texts(t.as_py() for t in batch.column("text")), 1):
                found.append(total)
                size += len(found[-1][-1])
                if size > 4 * PAIRS or at == len(batch):
                    columns = [batch.column(c)[start:at] for c in ("id", "row")] + list(map(pa.array, zip(*found, strict=True)))
                    yield pa.RecordBatch.from_arrays(columns, ["id", "row", "n_a", "n_b", "n_groups", "groups_sha256", "links"])
                    found, start, size = [], at, 0

    kind = docs.schema[id_col].dataType.simpleString()
    path = job_dir(spark, "token-alignment") + "/aligned"
    docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text")).mapInArrow(
        aligned, f"id {kind}, row long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
    ).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    known = pair_counts(rows)
    parts = -(-known.count() // KNOWN_PAIRS) or 1
    sums = None
    for part in range(parts):
        some = _usual(rows, known.filter(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part).toArrow())
        sums = some if sums is None else sums.unionByName(some)
    totals = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    # Only the number of links goes through the join, not the links.
    return rows.withColumn("n_links", (F.octet_length("links") / 4).cast("long")).drop("links").join(totals, "row").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
        "n_best", "count_sum", "groups_sha256",
    )
