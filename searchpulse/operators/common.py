"""Small helpers shared by operators: global ordinals and NULL-safe joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchpulse.session import ensure_checkpoint_dir


def with_ordinal(df: DataFrame, order: Sequence[Column | str], name: str = "ordinal") -> DataFrame:
    """Add the 1-based place of each row in ``order`` over the whole DataFrame.

    A global ``row_number()`` window would send every row to one task. Here
    the rows are range-partitioned by the sort, written once to the shared
    checkpoint folder (so both passes see the same partitions), counted per
    partition, and numbered from each partition's offset. Every step runs
    in parallel; only one count per partition reaches the offsets table.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    counts = ordered.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row_id").alias("_base")
    )
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    numbered = ordered.join(F.broadcast(offsets.select("_part", "_base", "_offset")), "_part")
    return numbered.withColumn(
        name, (F.col("_offset") + F.col("_row_id") - F.col("_base") + 1).cast("long")
    ).drop("_part", "_row_id", "_base", "_offset", "_n")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL (a NULL geo is a value, not a
    missing key); the result keeps one copy of each key column."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        test = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = test if cond is None else (cond & test)
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    if how in ("right", "right_outer"):
        for k in keys:
            joined = joined.withColumn(k, F.col(f"_r_{k}"))
    elif how in ("full", "full_outer", "outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(left[k], F.col(f"_r_{k}")))
    return joined.drop(*[f"_r_{k}" for k in keys])
