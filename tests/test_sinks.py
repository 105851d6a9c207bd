"""Upserts, per-run appends and restarts of the table writes."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from searchpulse.operators import clean
from searchpulse.schemas import SILVER
from searchpulse.sinks.tables import append_run, merge_best, register_table, upsert

T = datetime(2026, 1, 12, 6, 0)


def _silver(spark, rows):
    return spark.createDataFrame(
        [(d, k, v, g, "c", T, T) for d, k, v, g in rows], SILVER
    )


ROWS = [(date(2024, 1, 7), "alpha", 60, "US"), (date(2024, 1, 14), "alpha", 0, "US"),
        (date(2024, 1, 7), "beta", 30, None)]


def _read(spark, path):
    return spark.read.schema(SILVER).parquet(path).select(*SILVER.fieldNames())


def test_plain_upsert_inserts_null_keys_again(spark, scratch):
    path = f"{scratch}/silver"
    src = _silver(spark, ROWS)
    upsert(spark, src, path, clean.SILVER_KEYS, null_safe=False)
    upsert(spark, src, path, clean.SILVER_KEYS, null_safe=False)
    assert _read(spark, path).count() == 4


@pytest.mark.parametrize("partition_by", [None, ["date"]])
def test_null_safe_upsert_is_idempotent_and_replaces_rows(spark, scratch, partition_by):
    path = f"{scratch}/silver"
    upsert(spark, _silver(spark, ROWS), path, clean.SILVER_KEYS, null_safe=True,
           partition_by=partition_by)
    upsert(spark, _silver(spark, ROWS), path, clean.SILVER_KEYS, null_safe=True,
           partition_by=partition_by)
    assert _read(spark, path).count() == 3
    changed = _silver(spark, [(date(2024, 1, 7), "beta", 99, None), (date(2024, 2, 4), "gamma", 1, "FR")])
    upsert(spark, changed, path, clean.SILVER_KEYS, null_safe=True,
           partition_by=partition_by)
    got = {(r.keyword, r.interest_value) for r in _read(spark, path).collect()}
    assert got == {("alpha", 60), ("alpha", 0), ("beta", 99), ("gamma", 1)}


def test_upsert_rejects_duplicate_source_keys(spark, scratch):
    src = _silver(spark, ROWS + [ROWS[0]])
    with pytest.raises(ValueError):
        upsert(spark, src, f"{scratch}/silver", clean.SILVER_KEYS)


@pytest.mark.parametrize("partition_by", [None, ["date"]])
def test_repeated_upserts_keep_the_newest_rows(spark, scratch, partition_by):
    path = f"{scratch}/silver"
    for score in (60, 61, 62):
        upsert(spark, _silver(spark, [(date(2024, 1, 7), "alpha", score, "US")]), path, clean.SILVER_KEYS,
               null_safe=True, partition_by=partition_by)
        assert [r.interest_value for r in _read(spark, path).collect()] == [score]


def test_upsert_publishes_what_a_stopped_one_staged(spark, scratch):
    path = f"{scratch}/silver"
    upsert(spark, _silver(spark, ROWS), path, clean.SILVER_KEYS, null_safe=True)
    # Staged completely, then stopped before the table was overwritten.
    _silver(spark, [*ROWS, (date(2024, 3, 3), "staged", 5, "US")]).write.parquet(f"{path}__staging")
    upsert(spark, _silver(spark, [(date(2024, 1, 7), "alpha", 61, "US")]), path, clean.SILVER_KEYS, null_safe=True)
    got = sorted((r.keyword, r.interest_value) for r in _read(spark, path).collect())
    assert got == [("alpha", 0), ("alpha", 61), ("beta", 30), ("staged", 5)]


def test_registered_table_shows_all_partitions(spark, scratch):
    path = f"{scratch}/silver"
    for rows in ([], ROWS, [(date(2024, 5, 5), "later", 7, "US")]):
        upsert(spark, _silver(spark, rows), path, clean.SILVER_KEYS, null_safe=True, partition_by=["date"])
        name = register_table(spark, "parts", path, SILVER, namespace="sp_parts",
                              namespace_location=f"{scratch}/ns", partition_by=["date"])
        spark.catalog.refreshTable(name)
        assert spark.table(name).count() == _read(spark, path).count()
    assert spark.table(name).count() == 4


def test_append_run_is_at_most_once(spark, scratch):
    path = f"{scratch}/bronze"
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    append_run(df, path, "r1")
    append_run(df, path, "r1")
    append_run(df, path, "r2")
    counts = {r.run_id: r["count"] for r in spark.read.parquet(path).groupBy("run_id").count().collect()}
    assert counts == {"r1": 5, "r2": 5}


def test_merge_best_is_order_independent(spark, scratch):
    order = clean.latest_first()
    early = datetime(2024, 1, 1)
    late = datetime(2024, 2, 1)
    cols = "date date, keyword string, interest_value int, geo string, category string, ingested_at timestamp"
    a = spark.createDataFrame([(date(2024, 1, 7), "k", 10, None, "c", late)], cols)
    b = spark.createDataFrame([(date(2024, 1, 7), "k", 90, None, "c", early)], cols)
    results = []
    for name, batches in (("ab", [a, b]), ("ba", [b, a])):
        path = f"{scratch}/{name}"
        for i, batch in enumerate(batches):
            merge_best(spark, batch, path, clean.SILVER_KEYS, order, partition_by=["date"])
        results.append([(r.interest_value, r.ingested_at) for r in spark.read.parquet(path).collect()])
    assert results[0] == results[1] == [(10, late)]


def test_register_table_is_idempotent(spark, scratch):
    path = f"{scratch}/t"
    spark.range(3).write.parquet(path)
    name = register_table(spark, "t", path, spark.range(1).schema, namespace="sp_test", namespace_location=f"{scratch}/ns")
    assert register_table(spark, "t", path, spark.range(1).schema, namespace="sp_test", namespace_location=f"{scratch}/ns") == name
    assert spark.table(name).count() == 3


@pytest.mark.parametrize(("write", "partition_by"), [("upsert", None), ("upsert", ["date"]), ("merge_best", ["date"])])
def test_columns_that_only_the_table_has_survive(spark, scratch, partition_by, write):
    path = f"{scratch}/silver"
    upsert(spark, _silver(spark, ROWS).withColumn("extra", F.lit("kept")), path, clean.SILVER_KEYS, True, partition_by)
    changed = _silver(spark, [(date(2024, 1, 7), "alpha", 99, "US")])
    if write == "upsert":
        upsert(spark, changed, path, clean.SILVER_KEYS, True, partition_by)
    else:
        merge_best(spark, changed, path, clean.SILVER_KEYS, [F.desc("interest_value")], partition_by)
    got = {(r.keyword, r.interest_value, r.extra) for r in spark.read.option("mergeSchema", True).parquet(path).collect()}
    assert {("alpha", 99, None), ("alpha", 0, "kept"), ("beta", 30, "kept")} <= got


def test_run_repeated_without_rows_is_empty(spark, scratch):
    rows = spark.createDataFrame([(1,), (2,)], "n int")
    for run, df in (("a b/1", rows), ("second", rows), ("a b/1", rows.limit(0))):
        append_run(df, f"{scratch}/runs", run)
    stored = spark.read.parquet(f"{scratch}/runs")
    assert sorted(map(tuple, stored.collect())) == [(1, "second"), (2, "second")]


def test_managed_table_is_never_dropped(spark, scratch):
    rows = spark.createDataFrame([(1,)], "n int")
    rows.write.saveAsTable("owned_rows")
    with pytest.raises(ValueError, match="owned_rows"):
        register_table(spark, "owned_rows", f"{scratch}/elsewhere", rows.schema)
    assert spark.table("owned_rows").count() == 1
    spark.sql("DROP TABLE owned_rows")
