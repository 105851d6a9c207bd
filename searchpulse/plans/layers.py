"""One persisted refresh of the three layers: bronze, silver and gold.

A run appends this run's landed responses to bronze (at most once per run
id), upserts the notebook cleaning of the whole bronze into silver with
NULL-safe keys, overwrites gold from silver, and registers the three tables.

Every step is restartable: the bronze append overwrites the run's own
partition, the silver upsert stages its merged partitions under the run id
and a rerun publishes what a stopped one left, and gold is a pure function of silver. Stopping
anywhere and rerunning the same run id yields the same three tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from searchpulse.operators import clean, metrics
from searchpulse.schemas import BRONZE, SILVER
from searchpulse.sinks.tables import append_run, overwrite_table, register_table, upsert
from searchpulse.sources import interest
from searchpulse.sources.tables import path_exists, read_table

RUN_COLUMN = "run_id"
RUN_FIELD = StructField(RUN_COLUMN, StringType())


@dataclass(frozen=True)
class LayerPaths:
    """Where the three tables live, and the namespace they are registered in."""

    bronze: str
    silver: str
    gold: str
    namespace: str = "searchpulse"
    namespace_location: str | None = None


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """The bronze table: every run's rows, columns reconciled across runs."""
    return read_table(spark, path, schema=StructType([*BRONZE.fields, RUN_FIELD]))


def check_run_time(spark: SparkSession, paths: LayerPaths, run_id: str, run_time) -> None:
    """Refuse a run time that is not later than every other run's ``ingested_at``."""
    if not path_exists(spark, paths.bronze):
        return
    bronze = read_bronze(spark, paths.bronze)
    others = bronze.filter(F.col(RUN_COLUMN) != run_id) if RUN_COLUMN in bronze.columns else bronze
    latest = others.agg(F.max("ingested_at").alias("m")).first()["m"]
    stamp = spark.range(1).select(F.lit(run_time).cast("timestamp").alias("t")).first()["t"]
    if latest is not None and stamp <= latest:
        raise ValueError(f"run time {stamp} is not later than the latest load {latest}")


def refresh_layers(
    spark: SparkSession,
    responses: DataFrame,
    catalog: DataFrame,
    paths: LayerPaths,
    run_id: str,
    run_time,
) -> DataFrame:
    """Run one refresh and return the gold table it leaves."""
    check_run_time(spark, paths, run_id, run_time)
    new_rows = interest.bronze_ingest(responses, catalog, run_time)
    append_run(new_rows, paths.bronze, run_id, run_column=RUN_COLUMN)

    bronze = read_bronze(spark, paths.bronze).select(*BRONZE.fieldNames())
    silver = clean.silver_notebook(bronze, run_time)
    upsert(spark, silver, paths.silver, clean.SILVER_KEYS, null_safe=True, partition_by=["date"], check_unique=False)

    stored = spark.read.schema(SILVER).parquet(paths.silver).select(*SILVER.fieldNames())
    gold = metrics.gold_notebook(stored, run_time)
    overwrite_table(gold, paths.gold)

    register_layers(spark, paths, StructType([*BRONZE.fields, RUN_FIELD]), SILVER, gold.schema, [RUN_COLUMN])
    return spark.read.schema(gold.schema).parquet(paths.gold)


def register_layers(
    spark: SparkSession, paths: LayerPaths, bronze: StructType, silver: StructType, gold: StructType,
    bronze_partitions: list[str] | None = None,
) -> None:
    """Register the three tables; silver is partitioned by date."""
    for name, path, schema, parts in (
        ("bronze_trends", paths.bronze, bronze, bronze_partitions), ("silver_trends", paths.silver, silver, ["date"]),
        ("gold_trade_scale", paths.gold, gold, None),
    ):
        register_table(spark, name, path, schema, namespace=paths.namespace,
                       namespace_location=paths.namespace_location, partition_by=parts)


def refresh_declarative(
    spark: SparkSession,
    responses: DataFrame,
    catalog: DataFrame,
    paths: LayerPaths,
    run_time,
) -> DataFrame:
    """The declarative refresh: all three layers recomputed from the latest
    fetch alone (bronze from ``responses``, declarative silver with its
    expectations, gold with every month) and overwritten. The expectation
    failures are written beside silver. Returns the gold table."""
    bronze = interest.bronze_ingest(responses, catalog, run_time)
    overwrite_table(bronze, paths.bronze)
    stored_bronze = spark.read.schema(bronze.schema).parquet(paths.bronze)
    silver, failures = clean.silver_declarative(stored_bronze, run_time)
    overwrite_table(silver, paths.silver, partition_by=["date"])
    overwrite_table(failures, f"{paths.silver.rstrip('/')}__expectations")
    stored_silver = spark.read.schema(silver.schema).parquet(paths.silver)
    gold = metrics.gold_declarative(stored_silver, run_time)
    overwrite_table(gold, paths.gold)
    register_layers(spark, paths, bronze.schema, silver.schema, gold.schema)
    return spark.read.schema(gold.schema).parquet(paths.gold)
