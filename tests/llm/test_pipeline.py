"""The corpus pipeline's stages on small made-up documents, odd rows included."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F
from searchpulse.llm import decontamination, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Good texts in two invented languages, poor ones, copies, a leaked passage, and odd rows."""
    rng = random.Random(3)
    words = {"aa": [f"{a}{b}ula" for a in "bdfgk" for b in "aeiou"], "bb": [f"{a}{b}cht" for a in "mnprs" for b in "aeiou"]}
    leak = " ".join(rng.choices(words["aa"], k=15))
    rows = []
    for i in range(600):
        lang = "aa" if i % 2 else "bb"
        text = ". ".join(" ".join(rng.choices(words[lang], k=9)).capitalize() for _ in range(6)) + "."
        rows.append((i, "$$ click ## " * 30 if i % 5 == 0 else text, lang, "s", 1))
    rows += [(1000 + i, rows[1][1], "aa", "s", 1) for i in range(20)]
    rows += [(2000, f"{rows[3][1]} {leak} {rows[7][1]}", "aa", "s", 1), (2001, None, None, None, None), (2002, "", "aa", "s", 0), (None, "", None, None, 0)]
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 5 != 0), 0) for i in range(600)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q", leak), ("none", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_pipeline_keeps_one_clean_copy_of_each_good_text(spark, root):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, root).select("doc_id").distinct().collect()}
    assert not packed & {i for i in range(600) if i % 5 == 0}
    assert len(packed & {1, *range(1000, 1020)}) == 1 and 2000 not in packed
    assert len(packed & {i for i in range(600) if i % 5}) >= 470


def test_stages_accept_an_empty_table_behind_the_first(spark, root):
    empty = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES[2:]:
        assert stage(spark, empty, root).count() == 0, name


def test_columns_with_working_names_are_kept(spark):
    docs = spark.createDataFrame([(1, "some words here", "x"), (2, "some words here", "y")], "doc_id long, text string, kept string")
    for name in ("_fp", "_keep_id", "_ROW", "_row"):
        named = docs.withColumnRenamed("kept", name)
        assert simhash.drop_near_duplicates(named).columns == named.columns
        clean = decontamination.drop_contaminated(named, docs.select(F.lit("q").alias("item_id"), F.lit("other").alias("text")))
        assert sorted(r[name] for r in clean.select(name, "doc_id", "text").collect()) == ["x", "y"]
