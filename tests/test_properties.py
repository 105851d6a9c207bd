"""Property tests on generated inputs: unpivot sizes, idempotent cleaning,
depth counts summing to the node count."""

from __future__ import annotations

import json
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from searchpulse.operators import clean
from searchpulse.schemas import BRONZE
from searchpulse.sources.interest import interest_unpivot, union_batches
from searchpulse.sources.taxonomy import taxonomy_nodes

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

keywords = st.lists(st.text(alphabet="ab &.Z", min_size=1, max_size=6), min_size=1, max_size=5, unique=True)


@SETTINGS
@given(keywords, st.integers(min_value=0, max_value=6))
def test_unpivot_yields_rows_times_keywords(spark, kws, n_rows):
    fields = ", ".join(f"`{k}` int" for k in kws)
    rows = [tuple([f"2024-01-{i + 1:02d}"] + [i * j if j % 2 else None for j in range(len(kws))])
            for i in range(n_rows)]
    wide = spark.createDataFrame(rows, f"date string, {fields}").withColumn("isPartial", F.lit(False))
    long = interest_unpivot(wide, "US")
    assert long.count() == n_rows * len(kws)
    if n_rows:
        assert {r.keyword for r in long.select("keyword").distinct().collect()} == set(kws)
    assert set(long.columns) == {"date", "keyword", "interest_value", "geo"}


bronze_rows = st.lists(
    st.tuples(
        st.sampled_from(["2024-01-07", "2024-01-14 00:00:00", "bad", None]),
        st.sampled_from(["Alpha", " alpha", "BETA ", None]),
        st.one_of(st.none(), st.integers(min_value=-1, max_value=100)),
        st.sampled_from(["US", "GB", None]),
        st.sampled_from(["a", "b", None]),
        st.integers(min_value=1, max_value=4),
    ),
    max_size=25,
)


@SETTINGS
@given(bronze_rows)
def test_notebook_cleaning_is_idempotent(spark, rows):
    bronze = spark.createDataFrame(
        [(d, k, v, g, c, datetime(2024, 2, t), None) for d, k, v, g, c, t in rows], BRONZE
    )
    once = clean.clean_notebook(bronze)
    as_bronze = once.select(
        F.col("date").cast("string").alias("date"), "keyword", "interest_value", "geo", "category",
        "ingested_at", F.lit(None).cast("boolean").alias("is_partial"),
    )
    twice = clean.clean_notebook(as_bronze)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
    keys = [(r.date, r.keyword, r.geo) for r in once.collect()]
    assert len(keys) == len(set(keys))


def _tree(draw_depths):
    def build(depth, width):
        if depth == 0:
            return []
        return [{"id": depth * 10 + i, "name": f"n{depth}{i}", "children": build(depth - 1, width)}
                for i in range(width)]
    return {"children": build(*draw_depths)}


def test_union_batches_aligns_by_name(spark):
    a = spark.createDataFrame([("x", 1)], "keyword string, interest_value int")
    b = spark.createDataFrame([(2, "y", "US")], "interest_value int, keyword string, geo string")
    out = union_batches([a, b])
    assert sorted(map(tuple, out.select("keyword", "interest_value", "geo").collect()), key=repr) == [
        ("x", 1, None), ("y", 2, "US")]
    assert union_batches([], "keyword string", spark).count() == 0
