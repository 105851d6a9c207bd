"""Cleaning bronze into silver.

Two rule sets exist. The notebook rules keep zero scores and drop rows with a
NULL date, keyword or score or a negative score. The declarative rules keep
only positive scores and then drop rows failing named expectations, reporting
how many failed each one.

De-duplication keeps, per (date, keyword, geo), the row with the latest
``ingested_at``, then the highest score, then the lowest category (NULL last).
Bronze repeats every week in every load of its window, so it runs in two
steps that both shrink the data before it moves:

1. per keyword as written, geo, category and span of 16 weeks, one column a week
   with the maximum of one exact sort key packing (ingested_at, score[, is_partial]).
   Maxima of fixed width are a hash aggregate with map-side combine, so each map task holds and
   sends one row per span instead of one per week or load. Keywords and unusual
   date texts are normalised after it, on far fewer rows;
2. the spans are dealt by series and spread into weeks. Among the few spellings and categories
   left per key, a ``row_number`` window picks the winner (latest load, highest score, then lowest
   category).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from searchpulse.functions import normalize_keyword, parse_week_date, plain_week_date, to_int_score

SILVER_KEYS = ("date", "keyword", "geo")

# Named row rules of the declarative variant, as SQL predicates.
SILVER_EXPECTATIONS = {
    "valid_interest": "interest_value >= 0",
    "valid_keyword": "keyword IS NOT NULL",
    "valid_date": "date IS NOT NULL",
}

NOTEBOOK_COLUMNS = ("date", "keyword", "interest_value", "geo", "category", "ingested_at")


def _normal_keys() -> dict[str, Column]:
    return {"date": parse_week_date("date"), "keyword": normalize_keyword("keyword")}


def _with_int_scores(bronze: DataFrame) -> DataFrame:
    if isinstance(bronze.schema["interest_value"].dataType, IntegerType):
        return bronze
    return bronze.withColumn("interest_value", to_int_score("interest_value"))


def normalize_interest(bronze: DataFrame) -> DataFrame:
    """Parse ``date`` text to a date, make the score an int, normalise the keyword.

    ``geo`` and ``category`` are left as they are.
    """
    return _with_int_scores(bronze).withColumns(_normal_keys())


def filter_valid(df: DataFrame) -> DataFrame:
    """Notebook row rule: date, keyword and score present, score >= 0 (zeros stay)."""
    return df.filter(
        F.col("date").isNotNull()
        & F.col("keyword").isNotNull()
        & F.col("interest_value").isNotNull()
        & (F.col("interest_value") >= 0)
    )


def filter_positive(df: DataFrame) -> DataFrame:
    """Declarative row rule: score > 0 (zero, negative and NULL go)."""
    return df.filter(F.col("interest_value") > 0)


def notebook_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows that pass the notebook rules, normalised, not yet de-duplicated."""
    return filter_valid(normalize_interest(bronze))


def latest_first() -> list[Column]:
    """Window order whose first row is the row silver keeps for a key."""
    return [
        F.col("ingested_at").desc_nulls_last(),
        F.col("interest_value").desc_nulls_last(),
        F.col("category").asc_nulls_last(),
    ]


# The packed sort key: ingested_at in microseconds, then the score, then a
# code for is_partial (2 = false, 1 = true, 0 = NULL), in one DECIMAL(38, 0).
_SCORE_SCALE = 10**11
_PARTIAL_SCALE = 4
_PACKED = "decimal(38,0)"

# Most rows fit one long instead, which is much quicker to compare: times from 1970 to 2112 and scores below 512.
_LONG_TIMES = 2**52
_LONG_SCORES = 2**9

# So many weeks of a series make one row of the first step.
_WEEKS = 16


def _partial_code() -> Column:
    return F.when(~F.col("is_partial"), 2).when(F.col("is_partial"), 1).otherwise(0)


def _pack(with_partial: bool):
    ts = F.unix_micros("ingested_at").cast(_PACKED)
    packed = ts * F.lit(_SCORE_SCALE).cast(_PACKED) + F.col("interest_value").cast(_PACKED)
    if with_partial:
        packed = packed * F.lit(_PARTIAL_SCALE).cast(_PACKED) + _partial_code().cast(_PACKED)
    return packed


def _bits(with_partial: bool) -> Column:
    """The sort key of a row that fits one long."""
    bits = F.shiftleft(F.unix_micros("ingested_at"), 11).bitwiseOR(F.shiftleft(F.col("interest_value").cast("long"), 2))
    return bits.bitwiseOR(_partial_code().cast("long")) if with_partial else bits


def latest_packed(with_partial: bool = False, where: Column | None = None) -> Column:
    """Aggregate: the highest packed sort key of a group's rows, or of those ``where`` holds."""
    time, score = F.unix_micros("ingested_at"), F.col("interest_value")
    where = F.lit(True) if where is None else where
    short = time.between(0, _LONG_TIMES - 1) & (score < _LONG_SCORES)
    bits = F.max(F.when(where & short, _bits(with_partial)))
    packed = F.shiftright(bits, 11).cast(_PACKED) * F.lit(_SCORE_SCALE).cast(_PACKED) + F.shiftright(bits, 2).bitwiseAND(
        F.lit(_LONG_SCORES - 1)
    ).cast(_PACKED)
    if with_partial:
        packed = packed * F.lit(_PARTIAL_SCALE).cast(_PACKED) + bits.bitwiseAND(F.lit(_PARTIAL_SCALE - 1)).cast(_PACKED)
    return F.greatest(packed, F.max(F.when(where & ~short, _pack(with_partial))))


def packed_score(key: Column) -> Column:
    return (key % _SCORE_SCALE).cast("int")


def packed_time(key: Column) -> Column:
    return F.timestamp_micros(F.floor(key / _SCORE_SCALE).cast("long"))


def dedupe_latest(rows: DataFrame, with_partial: bool = False, dated: bool = False) -> DataFrame:
    """Normalise and de-duplicate rows holding date and keyword as written, geo,
    category, ingested_at, interest_value (and is_partial when
    ``with_partial``, which then breaks remaining ties: non-partial first).
    ``dated`` drops those without a valid date or keyword.

    Scores must be non-negative integers (this holds after the silver row rules, which run first).
    """
    week = F.coalesce(F.expr(f"pmod(unix_date(_day), {7 * _WEEKS}) div 7").cast("int"), F.lit(0))
    time, score = F.unix_micros("ingested_at"), F.col("interest_value")
    code = _partial_code() if with_partial else F.lit(0)
    short = F.coalesce(time.between(0, _LONG_TIMES - 1) & (score < _LONG_SCORES), F.lit(False))
    keyed = rows.withColumn("_day", plain_week_date("date")).withColumns(
        {"_week": week, "_bits": F.when(short, _bits(with_partial)).otherwise(-1)}
    )
    # A key too long for one column is part of the group instead.
    spans = keyed.groupBy(
        "keyword", "geo", "category", F.date_sub("_day", F.col("_week") * 7).alias("_from"),
        F.when(F.col("_day").isNull(), F.col("date")).alias("_text"),
        F.when(~short, F.struct(time.alias("time"), score.alias("score"), code.alias("code"))).alias("_long"),
    ).agg(*[F.max(F.when(F.col("_week") == i, F.col("_bits"))).alias(f"_{i}") for i in range(_WEEKS)])

    # A series stays together from here on, which also serves the windows and monthly groups built on silver.
    weeks = spans.withColumn("keyword", normalize_keyword("keyword")).repartition("keyword", "geo").select(
        "keyword", "geo", "category", "_from", "_text", "_long",
        F.posexplode(F.array(*[f"_{i}" for i in range(_WEEKS)])).alias("_week", "_bits")
    ).filter(F.col("_bits").isNotNull())
    part = lambda packed, name: F.when(F.col("_bits") >= 0, packed).otherwise(F.col(f"_long.{name}"))
    best = weeks.select(
        F.coalesce(F.date_add("_from", F.col("_week") * 7), parse_week_date("_text")).alias("date"), "keyword", "geo", "category",
        part(F.shiftright("_bits", 11), "time").alias("_time"),
        part(F.shiftright("_bits", 2).bitwiseAND(F.lit(_LONG_SCORES - 1)).cast("int"), "score").alias("interest_value"),
        part(F.col("_bits").bitwiseAND(F.lit(_PARTIAL_SCALE - 1)).cast("int"), "code").alias("_code"),
    )
    if dated:
        # One test of both: alone, the keyword's would run for every row read.
        best = best.filter(F.when(F.col("keyword").isNotNull(), F.col("date")).isNotNull())
    # is_partial only chooses among rows of one category; the category decides before it.
    w = Window.partitionBy(*SILVER_KEYS).orderBy(
        F.col("_time").desc_nulls_last(), F.col("interest_value").desc(), F.col("category").asc_nulls_last(), F.col("_code").desc()
    )
    out = best.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).withColumn(
        "ingested_at", F.timestamp_micros("_time")
    )
    if with_partial:
        out = out.withColumn("is_partial", F.when(F.col("_code") == 2, F.lit(False)).when(F.col("_code") == 1, F.lit(True)))
    return out.drop("_time", "_code", "_rn")


def clean_notebook(bronze: DataFrame) -> DataFrame:
    """Notebook silver without the audit column: the six silver data columns."""
    scored = _with_int_scores(bronze).filter(F.col("interest_value") >= 0)
    return dedupe_latest(scored.select(*NOTEBOOK_COLUMNS), dated=True).select(*NOTEBOOK_COLUMNS)


def silver_notebook(bronze: DataFrame, cleaned_at) -> DataFrame:
    """Notebook silver: normalise, keep valid rows, de-duplicate, stamp ``cleaned_at``."""
    return clean_notebook(bronze).withColumn("cleaned_at", _ts(cleaned_at))


def apply_expectations(
    df: DataFrame, rules: Mapping[str, str] = SILVER_EXPECTATIONS
) -> tuple[DataFrame, DataFrame]:
    """Drop rows failing any named SQL predicate (NULL counts as failing).

    Returns ``(kept, failures)``; ``failures`` is one row with the number of
    rows failing each rule, computed in one aggregate.
    """
    passes = {name: F.coalesce(F.expr(pred), F.lit(False)) for name, pred in rules.items()}
    keep = None
    for test in passes.values():
        keep = test if keep is None else (keep & test)
    kept = df.filter(keep) if keep is not None else df
    failures = df.agg(
        *[F.count_if(~test).alias(name) for name, test in passes.items()]
    )
    return kept, failures


def silver_declarative(bronze: DataFrame, cleaned_at) -> tuple[DataFrame, DataFrame]:
    """Declarative silver: positive scores, de-duplicate, stamp, then expectations.

    Every bronze column passes through (``is_partial`` included). Returns
    ``(silver, failures)`` where ``failures`` counts rows dropped per rule.
    """
    scored = filter_positive(_with_int_scores(bronze))
    # Rows tied on the silver ordering may still differ in is_partial; the
    # completed (non-partial) value wins so the choice is deterministic.
    deduped = dedupe_latest(scored.select(*NOTEBOOK_COLUMNS, "is_partial"), with_partial=True)
    stamped = deduped.select(*bronze.columns).withColumn("cleaned_at", _ts(cleaned_at))
    return apply_expectations(stamped)


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")
