"""Hard negatives for contrastive training: near rows of another label, by a secondary sort.

An anchor's positives are the rows of its own label that score highest against it. A hard negative of a positive is a row of
another label that scores at most as high, but not much lower.

Tasks score their rows against the anchors block by block and pass on only what can still matter: the best positives,
then, once these are known, the best negatives under each of them. Every pair becomes one packed key of anchor,
descending score and id. The keys are partitioned by anchor and sorted within partitions, so one pass over each
partition meets an anchor's pairs from the best down: a positive opens a window, and the negatives that follow fall into
the open ones. Only the open windows are held in memory, never an anchor's pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchpulse.session import ensure_checkpoint_dir

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
MARGIN = 80
# Bytes of anchor vectors sent to the workers at once; more anchors take more passes over the rows.
ANCHOR_BYTES = 64 << 20
# Scores held in memory at once.
BLOCK = 1 << 22
# Scaled components beyond this could overflow a score.
LARGEST = 1 << 26

KEY = np.dtype([("anchor", ">u4"), ("below", ">u8"), ("negative", "u1"), ("id", ">u8")])
_SIGN = np.uint64(1 << 63)


def _scaled(vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Matrix of floor(scale * component), short vectors filled with zeros, and which rows are usable."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    values = vectors.flatten()
    flat = values.cast(pa.float64()).fill_null(float("nan")).to_numpy(zero_copy_only=False)
    with np.errstate(invalid="ignore", over="ignore"):
        flat = np.floor(flat * scale)
        sound = np.abs(flat) <= LARGEST
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    out[row[sound], place[sound]] = flat[sound].astype(np.int64)
    return out, np.bincount(row[~sound], minlength=len(lengths)) == 0


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows; in floating point where no sum can be rounded."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    bound = width * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0))
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def _best(found: np.ndarray, most: int) -> np.ndarray:
    """Of rows (group, score, id): the first ``most`` different ones of each group, best score first, then smaller id."""
    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
    found = found[np.concatenate([[True], (found[1:] != found[:-1]).any(1)])[: len(found)]]
    first = np.searchsorted(found[:, 0], found[:, 0])
    return found[np.arange(len(found)) - first < most]


def _scan(
    batches: Iterator[pa.RecordBatch], anchors: tuple[np.ndarray, np.ndarray, np.ndarray], scale: int, most: int,
    windows: np.ndarray | None, margin: int,
) -> np.ndarray:
    """The best partners of each anchor among a task's rows, as (group, score, id).

    Without ``windows`` these are rows of the anchor's label, and a group is an anchor. ``windows`` holds the scores of each
    anchor's positives; then they are rows of other labels within reach of a positive, and a group is one of those."""
    ids, labels, matrix = anchors
    best = np.empty((0, 3), np.int64)
    for batch in batches:
        rows, sound = _scaled(batch.column("vector"), scale)
        row_ids, row_labels = (batch.column(c).to_numpy()[sound] for c in ("id", "label"))
        rows = rows[sound]
        step = max(BLOCK // max(len(rows), 1), 1)
        for at in range(0, len(ids) if len(rows) else 0, step):
            part = slice(at, at + step)
            scores = _products(matrix[part], rows)
            same = labels[part, None] == row_labels
            if windows is None:
                a, r = np.nonzero(same & (ids[part, None] != row_ids))
                if len(best):
                    # What an anchor's last kept row already beats cannot come in any more.
                    full = np.full(len(ids), np.iinfo(np.int64).min)
                    last = np.flatnonzero(np.bincount(best[:, 0], minlength=len(ids)) == most)
                    full[last] = best[np.searchsorted(best[:, 0], last, "right") - 1, 1]
                    near = scores[a, r] >= full[a + at]
                    a, r = a[near], r[near]
                new = [np.stack([a + at, scores[a, r], row_ids[r]], 1)]
            else:
                reach = windows[part]
                top, low = reach.max(1, initial=-1)[:, None], np.where(reach < 0, np.iinfo(np.int64).max, reach).min(1)[:, None]
                a, r = np.nonzero(~same & (scores <= top) & (scores >= 0) & (scores >= low // 100 * margin))
                near, new = scores[a, r], []
                for w in range(windows.shape[1]):
                    limit = reach[a, w]
                    fits = (near <= limit) & (near * 100 >= limit * margin)
                    new.append(np.stack([(a[fits] + at) * windows.shape[1] + w, near[fits], row_ids[r[fits]]], 1))
            best = _best(np.concatenate([best, *new]), most)
    return best


def _pack(anchor: np.ndarray, score: np.ndarray, row_id: np.ndarray, negative: bool) -> pa.Array:
    """Keys whose order as bytes is: anchor, higher score, positives before negatives, smaller id."""
    keys = np.empty(len(anchor), KEY)
    keys["anchor"], keys["negative"] = anchor, negative
    keys["below"] = ~(score.astype(np.int64).view(np.uint64) ^ _SIGN)
    keys["id"] = row_id.astype(np.int64).view(np.uint64) ^ _SIGN
    return pa.Array.from_buffers(pa.binary(KEY.itemsize), len(keys), [None, pa.py_buffer(keys.tobytes())]).cast(pa.binary())


def _stream(
    batches: Iterator[pa.RecordBatch], ids: np.ndarray, most: int, margin: int
) -> Iterator[pa.RecordBatch]:
    """Negatives of each positive, from keys in order. Holds one anchor's open windows at a time."""
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    current, windows = None, []
    for batch in batches:
        keys = np.frombuffer(b"".join(batch.column("key").to_pylist()), KEY)
        scores = ((~keys["below"].astype(np.uint64)) ^ _SIGN).view(np.int64).tolist()
        row_ids = (keys["id"].astype(np.uint64) ^ _SIGN).view(np.int64).tolist()
        out = []
        for anchor, negative, score, row_id in zip(
            keys["anchor"].tolist(), keys["negative"].tolist(), scores, row_ids, strict=True
        ):
            if anchor != current:
                current, windows = anchor, []
            if not negative:
                windows.append([row_id, score, 0])
                continue
            # Scores only fall from here on, so a window left behind stays closed.
            windows = [w for w in windows if w[2] < most and score * 100 >= w[1] * margin]
            for w in windows:
                w[2] += 1
                out.append((ids[anchor], w[0], w[2], row_id, w[1], score))
        columns = np.array(out, np.int64).reshape(-1, 6)
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[:, i], pa.int32() if i == 2 else pa.int64()) for i in range(6)], names
        )


def _mine(rows: DataFrame, anchors: pa.Table, scale: int, positives: int, negatives: int, margin: int) -> DataFrame:
    """Hard negatives of a bounded number of anchors."""
    spark = rows.sparkSession
    anchors = anchors.combine_chunks()
    matrix, sound = _scaled(anchors.column("vector").combine_chunks(), scale)
    ids = anchors.column("id").to_numpy()[sound]
    known = spark.sparkContext.broadcast((ids, anchors.column("label").to_numpy()[sound], matrix[sound]))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _scan(batches, known.value, scale, positives, None, margin)
        yield pa.RecordBatch.from_arrays([pa.array(best[:, i]) for i in range(3)], ["anchor", "score", "id"])

    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    chosen = rows.mapInArrow(near, "anchor long, score long, id long").distinct().withColumn(
        "place", F.row_number().over(order)
    ).filter(F.col("place") <= positives).toArrow()
    anchor, score, row_id, place = (chosen.column(c).to_numpy() for c in ("anchor", "score", "id", "place"))
    # A positive below zero has no negatives; -1 marks it like a missing one.
    reach = np.full((len(ids), positives), -1, np.int64)
    reach[anchor, place - 1] = np.maximum(score, -1)
    windows = spark.sparkContext.broadcast(reach)

    def hard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _scan(batches, known.value, scale, negatives, windows.value, margin)
        best[:, 0] //= positives
        best = np.unique(best, axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(best[:, 0]), _pack(best[:, 0], best[:, 1], best[:, 2], True)], ["anchor", "key"]
        )

    opening = pa.table({"anchor": anchor, "key": _pack(anchor, score, row_id, False)})
    pairs = rows.mapInArrow(hard, "anchor long, key binary").unionByName(spark.createDataFrame(opening))

    def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _stream(batches, known.value[0], negatives, margin)

    return pairs.repartition("anchor").sortWithinPartitions("key").select("key").mapInArrow(
        streamed, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    scale: int = SCALE, positives: int = POSITIVES, negatives: int = NEGATIVES, margin: int = MARGIN,
) -> DataFrame:
    """For each anchor (a row where ``is_anchor`` holds) and each of its positives: the first ``negatives`` hard negatives.

    A score is the inner product of floor(scale * component). Higher scores come first, ties by smaller id. The positives are
    the first ``positives`` other rows of the anchor's label. A negative has another label and a score from ``margin`` percent
    of the positive's score up to that score.

    Ids are integers. Rows with a NULL id, label, vector or component, with a component that is not finite or beyond 2**26 when
    scaled, take no part. A shorter vector counts as filled up with zeros. Exact copies of a row count once; rows that share an id
    but differ count each, but never as partners of their own id. An empty table, or one without anchors, gives an empty result.
    Only the three named columns and those of ``is_anchor`` are read."""
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.when(F.col(label_col).isNotNull(), F.xxhash64(label_col)).alias("label"),
        F.col(vector_col).alias("vector"), is_anchor.alias("anchor"),
    ).dropna(subset=["id", "label", "vector"])
    anchors = rows.filter("anchor").drop("anchor")
    rows = rows.drop("anchor")
    size = anchors.agg(F.sum(8 * (F.size("vector") + 2))).first()[0] or 0
    parts = -(-size // ANCHOR_BYTES) or 1
    found = None
    for part in range(parts):
        some = anchors.filter(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).dropDuplicates()
        mined = _mine(rows, some.toArrow(), scale, positives, negatives, margin)
        found = mined if found is None else found.unionByName(mined)
    return found
