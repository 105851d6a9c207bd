"""Landed interest-over-time responses -> long interest rows.

A response answers one request of up to five keywords: per weekly point a
map from each requested term to its score, scaled jointly to the request's
peak. Responses for different batches are concatenated without rescaling.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LONG_COLUMNS = ("date", "keyword", "interest_value")


def _quoted(name: str) -> Column:
    """A column by its exact name: dots, spaces and ``&`` are not parsed."""
    return F.col("`" + name.replace("`", "``") + "`")


def interest_unpivot(wide: DataFrame, geo: str | None, id_columns: Iterable[str] = ("date",)) -> DataFrame:
    """Wide response (``date`` plus one column per keyword, optional ``isPartial``)
    -> ``(date, keyword, interest_value, geo)`` rows.

    Partial-period rows and NULL scores stay. Keyword columns may hold spaces,
    ``&`` or dots; they are addressed by name, never parsed as expressions.
    """
    ids = list(id_columns)
    kept = wide.drop("isPartial", "is_partial")
    values = [_quoted(c) for c in kept.columns if c not in ids]
    long = kept.unpivot([_quoted(c) for c in ids], values, "keyword", "interest_value")
    return long.withColumn("interest_value", F.col("interest_value").cast("int")).withColumn(
        "geo", F.lit(geo).cast("string")
    )


WIDE_TABLE = "columns array<string>, data array<array<string>>"


def wide_tables_to_long(tables: DataFrame) -> DataFrame:
    """Landed wide tables, each with keyword columns of its own -> (date, keyword, interest_value, geo) rows.

    ``tables`` holds one table a row: its ``geo``, and ``body`` as JSON with the names in ``columns`` and the rows in
    ``data``. The first column is the date; a last column ``isPartial`` is dropped. Tables with any columns are
    combined in one plan. Names are data here, so dots, quotes, spaces and case stay as they are, and
    NULL scores keep their rows."""
    named = tables.select("geo", F.from_json("body", WIDE_TABLE).alias("t")).select(
        "geo", F.slice("t.columns", 2, F.greatest(F.size("t.columns") - F.when(
            F.element_at("t.columns", -1) == "isPartial", 2
        ).otherwise(1), F.lit(0))).alias("keywords"), F.explode("t.data").alias("row"),
    )
    return named.select(
        "geo", F.get("row", F.lit(0)).alias("date"), "row", F.posexplode("keywords").alias("at", "keyword")
    ).select("date", "keyword", F.get("row", F.col("at") + 1).try_cast("int").alias("interest_value"), "geo")


def with_categories(long: DataFrame, catalog: DataFrame, ingested_at) -> DataFrame:
    """Each row once per distinct catalog category of its exact keyword (NULL when none), stamped ``ingested_at``."""
    cats = keyword_categories(catalog).withColumnRenamed("keyword", "_kw")
    return long.join(cats, long["keyword"] == cats["_kw"], "left").drop("_kw").withColumn(
        "ingested_at", F.lit(ingested_at).cast("timestamp")
    )


def union_batches(frames: Sequence[DataFrame], schema: StructType | str | None = None,
                  spark=None) -> DataFrame:
    """Bag union of per-batch frames aligned by column name; a column missing
    from a batch is NULL there. No frames give an empty table of ``schema``."""
    frames = list(frames)
    if not frames:
        if schema is None or spark is None:
            raise ValueError("an empty union needs a schema and a session")
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def successful(responses: DataFrame) -> DataFrame:
    """Responses without an error and with at least one point."""
    return responses.filter(
        F.col("error").isNull() & (F.coalesce(F.size("points"), F.lit(-1)) > 0)
    )


def interest_points(responses: DataFrame) -> DataFrame:
    """One row per point per scores entry of successful responses.

    Terms requested but absent from a point's map give no row; NULL scores stay.
    """
    points = successful(responses).select(
        "response_id", "requested_at", "geo", "timeframe", F.explode("points").alias("p")
    )
    return points.select(
        "response_id", "requested_at", "geo", "timeframe",
        F.col("p.date").alias("date"),
        F.col("p.is_partial").alias("is_partial"),
        F.explode("p.scores").alias("keyword", "interest_value"),
    )


def followup_rows(followups: DataFrame) -> DataFrame:
    """Responses fetched for single rising queries as bronze rows; the query is the keyword."""
    return successful(followups).select(
        F.col("query").alias("keyword"), "geo", F.lit(None).cast("string").alias("category"),
        F.col("requested_at").alias("ingested_at"), F.explode("points").alias("p"),
    ).select("keyword", "geo", "category", "ingested_at", "p.date", "p.interest_value", "p.is_partial")


def restrict_keywords(df: DataFrame, keywords: DataFrame | Iterable[str] | None,
                      column: str = "keyword") -> DataFrame:
    """Keep rows whose ``column`` is one of ``keywords`` (exact match).

    ``keywords`` may be a one-column DataFrame (semi-joined) or a list of strings.
    """
    if keywords is None:
        return df
    if isinstance(keywords, DataFrame):
        keys = keywords.select(F.col(keywords.columns[0]).alias("_k")).distinct()
        return df.join(keys, df[column] == F.col("_k"), "left_semi")
    return df.filter(F.col(column).isin(list(keywords)))


def interest_over_time(responses: DataFrame, keywords=None, geo: str | None = None) -> DataFrame:
    """Combine successful responses into one long series, optionally for some
    keywords and one geo (the geo filter reaches the scan as a pushed predicate)."""
    if geo is not None:
        responses = responses.filter(F.col("geo") == geo)
    return restrict_keywords(interest_points(responses), keywords)


def keyword_categories(catalog: DataFrame) -> DataFrame:
    """Distinct (keyword, category) pairs of the catalog, keyword as written."""
    return catalog.select("keyword", "category").dropDuplicates(["keyword", "category"])


def bronze_ingest(responses: DataFrame, catalog: DataFrame, ingested_at) -> DataFrame:
    """Long bronze rows: each point x term labelled with every distinct catalog
    category of that exact term (NULL category when none), stamped ``ingested_at``.

    ``ingested_at`` is a literal, or a column such as ``requested_at``.
    """
    stamp = ingested_at if isinstance(ingested_at, Column) else F.lit(ingested_at).cast("timestamp")
    points = interest_points(responses)
    cats = keyword_categories(catalog).withColumnRenamed("keyword", "_kw")
    labelled = points.join(cats, points["keyword"] == cats["_kw"], "left")
    return labelled.select(
        "date", "keyword", "interest_value", "geo", "category",
        stamp.alias("ingested_at"), "is_partial",
    )


def multi_country_interest(responses: DataFrame, countries: DataFrame, category: str = "") -> DataFrame:
    """Series of responses whose geo is a known country, with its display name
    and the caller's category label. Worldwide ('') and unknown geos drop out."""
    known = countries.select("geo", "country_name").dropDuplicates(["geo"])
    return interest_points(responses).join(known, "geo", "inner").select(
        "date", "keyword", "interest_value", "geo", "country_name",
        F.lit(category).alias("category"),
    )


def interest_wide(responses: DataFrame) -> DataFrame:
    """The upstream's wide shape: one row per response and point, with the
    requested keywords in request order and their scores aligned to them.

    Keyword sets differ per request, so the wide columns are an aligned pair
    of arrays (``keywords``, ``values``) rather than a data-dependent pivot.
    """
    points = successful(responses).select(
        "response_id", "geo", "timeframe", "keywords", F.posexplode("points").alias("point", "p")
    )
    return points.select(
        "response_id", "geo", "timeframe", "point",
        F.col("p.date").alias("date"),
        F.col("p.is_partial").alias("isPartial"),
        "keywords",
        F.transform("keywords", lambda k: F.try_element_at(F.col("p.scores"), k)).alias("values"),
    )
