"""A topic-category classifier for trending terms, trained on labelled
trending searches with Spark ML: tokenise, hashed term frequencies, and an
L2-regularised multinomial logistic regression. Training and scoring are
distributed; the model is a fixed-size weight vector per label.

Whether text tells the category at all differs between feeds. So the model is first fitted without a fifth of
the training examples. If it does not beat the most frequent label on that fifth, every term gets that label:
text without evidence then costs no accuracy. Otherwise the model is fitted again on all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchpulse.session import ensure_checkpoint_dir

HOLDOUT_FOLDS = 5
NUM_FEATURES = 1 << 14
MAX_ITER = 30
REG_PARAM = 0.01


def training_examples(searches: DataFrame) -> DataFrame:
    """Searches whose first category has a name: ``label`` is that name and
    ``text`` the query followed by the breakdown entries."""
    first = F.get("categories", 0)["name"]
    return searches.filter(first.isNotNull()).select(
        "path", "position", first.alias("label"),
        F.concat_ws(" ", F.coalesce("query", F.lit("")),
                    F.coalesce(F.array_join("trend_breakdown", " "), F.lit(""))).alias("text"),
    )


def is_holdout(df: DataFrame, salt: int | None = None) -> F.Column:
    """A fixed fifth: a hash of (path, position) modulo 5 equals 0. Another ``salt`` gives another fifth."""
    keys = ["path", "position"] + ([] if salt is None else [F.lit(salt)])
    return F.pmod(F.xxhash64(*keys), F.lit(HOLDOUT_FOLDS)) == 0


def _pipeline():
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, RegexTokenizer

    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"(?U)\W+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES),
        LogisticRegression(featuresCol="features", labelCol="label_idx", regParam=REG_PARAM,
                           maxIter=MAX_ITER, family="multinomial"),
    ])


def train(examples: DataFrame):
    """Fit on ``examples`` (path, position, label, text). Returns ``(labels, model, trusted)``: the label names in index order
    (most frequent first), the fitted pipeline, and whether it beats the most frequent label."""
    from pyspark.ml.feature import StringIndexer

    # Fitting passes over the examples many times: materialise them once in
    # the shared checkpoint folder instead of re-parsing the snapshot files.
    ensure_checkpoint_dir(examples.sparkSession)
    examples = examples.checkpoint(eager=True)
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="skip").fit(examples)
    indexed = indexer.transform(examples)
    back = is_holdout(examples, salt=1)
    model = _pipeline().fit(indexed.filter(~back))
    # Index 0 is the most frequent label.
    right, usual = model.transform(indexed.filter(back)).agg(
        F.count_if(F.col("prediction") == F.col("label_idx")), F.count_if(F.col("label_idx") == 0)
    ).first()
    trusted = right > usual
    return list(indexer.labels), _pipeline().fit(indexed) if trusted else model, trusted


def predict(trained, texts: DataFrame) -> DataFrame:
    """Add ``predicted_category`` and ``confidence`` (that category's probability)
    to ``texts``, which holds a ``text`` column."""
    from pyspark.ml.functions import vector_to_array

    labels, model, trusted = trained
    scored = model.transform(texts).withColumn("_p", vector_to_array("probability"))
    chosen = F.col("prediction").cast("int") if trusted else F.lit(0)
    names = F.array(*[F.lit(x) for x in labels])
    return scored.withColumn("_i", chosen).withColumn(
        "predicted_category", F.element_at(names, F.col("_i") + 1)
    ).withColumn("confidence", F.element_at("_p", F.col("_i") + 1)).drop(
        "tokens", "tf", "features", "rawPrediction", "probability", "prediction", "_p", "_i"
    )


def holdout_accuracy(examples: DataFrame) -> DataFrame:
    """One row: accuracy on the held-out fifth of a model trained on the rest,
    and the accuracy of always predicting the most frequent training label."""
    train_rows = examples.filter(~is_holdout(examples))
    test_rows = examples.filter(is_holdout(examples))
    model = train(train_rows)
    scored = predict(model, test_rows)
    top = train_rows.groupBy("label").count().orderBy(F.desc("count"), "label").first()
    majority = top["label"] if top else None
    return scored.agg(
        F.avg((F.col("predicted_category") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.lit(majority) == F.col("label")).cast("double")).alias("majority_accuracy"),
        F.count(F.lit(1)).alias("held_out"),
    )
