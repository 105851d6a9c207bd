"""Trained operators on small made-up rows: held-out accuracy and odd input."""

from __future__ import annotations

import random

import numpy as np
import pytest
from searchpulse.llm import language, quality, toxicity
from searchpulse.llm.learning import fold

WORDS = "river stone garden window paper summer market yellow travel music silver forest letter winter".split()
FREMD = "straße brücke garten fenster papier sommer markt gelb reise musik silber wald brief winter".split()


def _rows(count=600):
    """Made-up texts: shouted junk is poor, and some clean ones are given insults."""
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(count):
        lang = "en" if i % 2 else "de"
        words = [rng.choice(WORDS if i % 2 else FREMD) for _ in range(rng.randint(15, 60))]
        poor, toxic = i % 5 == 0, i % 7 == 0
        if toxic:
            words[3:3] = rng.sample(["idiot", "moron", "scum", "trash"], 2)
        text = " ".join(w.upper() + "!!" for w in words) if poor else " ".join(words) + "."
        docs.append((i, text, lang))
        labels.append((i, int(not poor), int(toxic)))
    return docs, labels


@pytest.fixture(scope="module")
def tables(spark):
    docs, labels = _rows()
    odd = [(9001, None, None), (9002, "", "en"), (9003, "12 34 ...", None), (None, "river stone", "en"), (9004, "stone " * 5000, "en")]
    frame = spark.createDataFrame(docs + odd + docs[:1], "doc_id long, text string, lang string")
    return frame.selectExpr("*", "'x' as score", "1 as held_out"), spark.createDataFrame(
        labels, "doc_id long, quality int, toxic int"
    )


@pytest.mark.parametrize(("module", "label"), [(quality, "quality"), (toxicity, "toxic")])
def test_held_out_labels_are_predicted(tables, module, label):
    docs, labels = tables
    scored = module.score_documents(docs, labels)
    assert scored.count() == docs.count()
    assert scored.filter("score is null or score < 0 or score > 1").count() == 0
    held = scored.filter("held_out").join(labels, "doc_id")
    assert held.count() > 80
    assert held.filter(f"predicted = {label}").count() >= 0.97 * held.count()


def test_without_labels_every_text_still_gets_a_score(tables):
    docs, labels = tables
    none = labels.limit(0)
    assert {r.score for r in quality.score_documents(docs, none).collect()} == {0.5}
    # The general voters find insulting texts without any label.
    insulting = toxicity.score_documents(docs, none).filter("predicted = 1")
    assert insulting.count() > 0 and insulting.join(labels.filter("toxic = 0"), "doc_id").count() == 0
    assert quality.score_documents(docs.limit(0), labels).count() == 0


def test_good_documents_are_kept_with_all_columns(tables):
    docs, labels = tables
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    clean = labels.filter("quality = 1")
    assert kept.join(clean, "doc_id", "left_semi").dropDuplicates(["doc_id"]).count() >= 0.99 * clean.count()


def test_languages_of_held_out_texts(tables):
    docs, _ = tables
    found = {r.doc_id: r for r in language.identify_documents(docs).collect()}
    truth = {i: lang for i, _, lang in _rows()[0]}
    held = [i for i in truth if found[i].held_out]
    assert sum(found[i].lang_pred == truth[i] for i in held) >= 0.98 * len(held)
    for i in (9001, 9002, 9003):
        assert (found[i].lang_pred, found[i].score, found[i].rejected) == ("und", 0.0, True)
    kept = {r.doc_id for r in language.keep_identified(docs).collect()}
    assert not kept & {9001, 9002, 9003}
    assert len(kept & set(truth)) >= 0.99 * len(truth)


def test_no_known_language_means_all_are_rejected(tables):
    docs = tables[0].withColumn("lang", tables[0]["lang"].substr(9, 1)).selectExpr("doc_id", "text", "nullif(lang, '') as lang")
    assert language.identify_documents(docs).filter("not rejected").count() == 0


def test_pair_sum_equals_all_pairs():
    rng = np.random.default_rng(1)
    model = quality.FactorizationMachine(np.zeros(1), np.zeros(9), rng.normal(size=(9, 3)))
    index, value = np.array([0, 3, 4, 8]), np.array([1.0, 0.5, -2.0, 0.1])
    pairs = sum(
        model.factor[index[i]] @ model.factor[index[j]] * value[i] * value[j] for i in range(4) for j in range(i)
    )
    assert model.raw(index, value) == pytest.approx(pairs)


def test_correlated_voters_count_once():
    fired = np.zeros((200, 5), bool)
    fired[:40, :4] = True  # one voter in four copies
    fired[40:60, 4] = True
    known = np.zeros(200)
    known[:60] = 1
    model = toxicity.fit_labels(fired, known)
    copies, single = model.posterior(np.array([[1, 1, 1, 1, 0], [1, 0, 0, 0, 0]], bool))
    assert copies == pytest.approx(single, abs=0.05)


def test_fold_of_a_null_id(spark):
    row = spark.sql("select cast(null as bigint) as i, 10L as j").select(fold("i", 5).alias("i"), fold("j", 5).alias("j")).first()
    assert row.i == 0 and 0 <= row.j < 5


def test_repeated_ids_give_one_example_each(spark, monkeypatch):
    docs = spark.createDataFrame([(i % 10, f"text {i}") for i in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(10)], "doc_id long, quality int")
    monkeypatch.setattr(quality, "fit", len)
    outside = labels.filter(fold("doc_id", quality.FOLDS) != 0).count()
    assert quality.train(docs, labels) == outside
    assert quality.train(docs, labels, max_rows=3) == 3
