"""Weekly upkeep of the three layers: one new run changes only the series that it touches.

A full refresh cleans the whole bronze history and rebuilds gold each week. Here the new run's rows are
cleaned alone. That is enough, because the run is later than all before it and so its rows win over every stored
observation of the same week, keyword and place. Gold is then recomputed for the touched keyword-place series only, since
growth never looks beyond one series.

The changes to gold are written before gold is, under the run's id. A run that is repeated after a stop takes them
from there, so it leaves the same tables and returns the same report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchpulse.operators import clean, metrics
from searchpulse.plans.layers import RUN_COLUMN, RUN_FIELD, LayerPaths, check_run_time, register_layers
from searchpulse.schemas import BRONZE, SILVER
from searchpulse.sinks.tables import append_run, overwrite_table, replace_rows, upsert
from searchpulse.sources import interest
from searchpulse.sources.tables import path_exists

SERIES = ("keyword", "geo")
REPORT = ("avg_interest", "yoy_growth_pct")


def _same(left: DataFrame, right: DataFrame, keys) -> Column:
    """Equal keys, with NULL as a value."""
    test = F.lit(True)
    for key in keys:
        test = test & left[key].eqNullSafe(right[key])
    return test


def gold_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Gold rows that differ in any column but ``updated_at``: their keys, ``change`` (added, removed or changed), and
    the row ``before`` and ``after``, NULL where there is none."""
    values = [c for c in new.columns if c not in (*metrics.MONTH_KEYS, "updated_at")]
    side = lambda df, name: df.select(*metrics.MONTH_KEYS, F.struct(*values, "updated_at").alias(name))
    both = side(old, "before").withColumn("after", F.lit(None).cast(side(new, "x").schema["x"].dataType)).unionByName(
        side(new, "after").withColumn("before", F.lit(None).cast(side(old, "x").schema["x"].dataType))
    )
    met = both.groupBy(*metrics.MONTH_KEYS).agg(
        F.first("before", ignorenulls=True).alias("before"), F.first("after", ignorenulls=True).alias("after")
    )
    same = F.lit(True)
    for value in values:
        same = same & F.col(f"before.{value}").eqNullSafe(F.col(f"after.{value}"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(~same, "changed")
    return met.withColumn("change", change).filter(F.col("change").isNotNull())


def change_report(changes: DataFrame) -> DataFrame:
    """Mean interest and growth before and after, per changed gold row."""
    return changes.select(
        *metrics.MONTH_KEYS, "change", F.col("before.avg_interest").alias("old_avg_interest"),
        F.col("after.avg_interest").alias("new_avg_interest"), F.col("before.yoy_growth_pct").alias("old_yoy_growth_pct"),
        F.col("after.yoy_growth_pct").alias("new_yoy_growth_pct"),
    )


def refresh_incrementally(
    spark: SparkSession, responses: DataFrame, catalog: DataFrame, paths: LayerPaths, run_id: str, run_time,
) -> DataFrame:
    """Bring existing layers up to date with one new run; returns the report of :func:`change_report`.

    The tables end as a full refresh would leave them, apart from the times at which rows were written. ``run_time`` must be
    later than every earlier load, and runs are applied one after the other."""
    check_run_time(spark, paths, run_id, run_time)
    append_run(interest.bronze_ingest(responses, catalog, run_time), paths.bronze, run_id, run_column=RUN_COLUMN)
    added = spark.read.schema(BRONZE).parquet(f"{paths.bronze}/{RUN_COLUMN}={run_id}")
    fresh = clean.silver_notebook(added, run_time)
    upsert(spark, fresh, paths.silver, clean.SILVER_KEYS, null_safe=True, partition_by=["date"], check_unique=False)

    gold_schema = metrics.gold_notebook(spark.createDataFrame([], SILVER), run_time).schema
    stored = f"{paths.gold.rstrip('/')}__changes/{run_id}"
    if not path_exists(spark, f"{stored}/_SUCCESS"):
        touched = fresh.select(*SERIES).distinct()
        silver = spark.read.schema(SILVER).parquet(paths.silver)
        gold = spark.read.schema(gold_schema).parquet(paths.gold)
        new = metrics.gold_notebook(silver.join(touched, _same(silver, touched, SERIES), "left_semi"), run_time)
        old = gold.join(touched, _same(gold, touched, SERIES), "left_semi")
        overwrite_table(gold_changes(old, new), stored)
    changes = spark.read.parquet(stored)
    replace_rows(
        spark, changes.select(*metrics.MONTH_KEYS),
        changes.filter(F.col("after").isNotNull()).select(*metrics.MONTH_KEYS, "after.*"), paths.gold, metrics.MONTH_KEYS,
    )
    register_layers(spark, paths, StructType([*BRONZE.fields, RUN_FIELD]), SILVER, gold_schema, [RUN_COLUMN])
    return change_report(changes)
