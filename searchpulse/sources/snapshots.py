"""Trending-now snapshot files: whole JSON documents landed one per fetch.

A body is either a list ``[{"date": ..., "data": PAYLOAD}, ...]`` or one bare
PAYLOAD object. ``[]``, ``{}`` and ``{"error": ...}`` are valid but hold no
searches. Bodies that are not JSON, or JSON of neither shape, are
quarantined with a reason.

Each body is parsed once into a VARIANT and cast to the declared payload
schema; a field of the wrong type becomes NULL without losing the rest of
the search. The work is per file (one row each), so it needs no shuffle and
scales with the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchpulse.functions import region_from_path, utc_date
from searchpulse.schemas import PAYLOAD, SNAPSHOT_LIST

_LIST_TYPE = SNAPSHOT_LIST.simpleString()
_PAYLOAD_TYPE = PAYLOAD.simpleString()
_SEARCHES_TYPE = PAYLOAD["trending_searches"].dataType

SEARCH_FIELDS = (
    "query", "search_volume", "increase_percentage", "active", "start_timestamp",
    "categories", "trend_breakdown",
)


def _kind(value: Column, field: str) -> Column:
    """Type of a field of a JSON object; NULL if it is absent, ``VOID`` for a JSON null."""
    return F.schema_of_variant(F.try_variant_get(value, f"$.{field}", "variant"))


def _is_payload(value: Column) -> Column:
    """Whether a JSON object is empty or has the fields of a payload with the right types."""
    lists = [_kind(value, f) for f in ("trending_searches", "realtime_searches")]
    others = [_kind(value, f) for f in ("search_metadata", "error")]
    right = F.lit(True)
    for kind in lists:
        right = right & F.coalesce(kind.startswith("ARRAY") | (kind == "VOID"), F.lit(True))
    known = F.coalesce(*lists, *others).isNotNull()
    return (F.to_json(value) == "{}") | (known & right)


def _all_dated(value: Column) -> Column:
    """Whether every element of a JSON list is an object with a date or data, its data a payload."""
    elements = F.try_variant_get(value, "$", "array<variant>")
    data = lambda e: F.try_variant_get(e, "$.data", "variant")
    return F.forall(elements, lambda e: F.when(data(e).isNull(), _kind(e, "date").isNotNull()).otherwise(
        (F.schema_of_variant(data(e)) == "VOID") | _is_payload(data(e))
    ))


def parse_files(files: DataFrame) -> DataFrame:
    """Per file: ``status`` ('ok', 'bad'), ``reason`` for bad files, and
    ``payloads``: array of (element, snapshot_date, payload) in document order
    (element 0 and NULL date for a bare payload)."""
    v = F.try_parse_json("body")
    first = F.regexp_extract("body", r"^\s*(\S)", 1)
    as_list = F.try_variant_get(F.col("_v"), "$", _LIST_TYPE)
    as_object = F.try_variant_get(F.col("_v"), "$", _PAYLOAD_TYPE)
    listed = F.transform(
        F.col("_list"),
        lambda e, i: F.struct(
            i.alias("element"), e["date"].alias("snapshot_date"), e["data"].alias("payload")
        ),
    )
    bare = F.array(
        F.struct(
            F.lit(0).alias("element"),
            F.lit(None).cast("string").alias("snapshot_date"),
            F.col("_obj").alias("payload"),
        )
    )
    parsed = (
        files.withColumn("_v", v)
        .withColumn("_first", first)
        .withColumn("_list", F.when(F.col("_first") == "[", as_list))
        .withColumn("_obj", F.when(F.col("_first") == "{", as_object))
    )
    reason = (
        F.when(F.col("_v").isNull(), F.lit("invalid JSON"))
        .when((F.col("_first") == "[") & (F.col("_list").isNull() | ~_all_dated(F.col("_v"))), F.lit("list elements are not {date, data} objects"))
        .when((F.col("_first") == "{") & (F.col("_obj").isNull() | ~_is_payload(F.col("_v"))), F.lit("object is not a payload"))
        .when(~F.col("_first").isin("[", "{"), F.lit("neither a list nor an object"))
    )
    return parsed.select(
        *[c for c in files.columns if c != "body"],
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("bad")).alias("status"),
        reason.alias("reason"),
        F.when(F.col("_first") == "[", F.lit("list")).when(F.col("_first") == "{", F.lit("object")).alias("shape"),
        F.when(F.col("_first") == "[", listed)
        .when(F.col("_first") == "{", bare)
        .alias("payloads"),
    )


def payloads(parsed: DataFrame) -> DataFrame:
    """One row per payload of a readable file: path, file columns, element, snapshot_date, payload."""
    keep = [c for c in parsed.columns if c not in ("payloads", "status", "reason")]
    return parsed.filter(F.col("status") == "ok").select(
        *keep, F.explode("payloads").alias("_p")
    ).select(*keep, "_p.element", "_p.snapshot_date", "_p.payload")


def searches(parsed: DataFrame) -> DataFrame:
    """One row per search: file columns, region, snapshot_date, 0-based ``position``
    across the file's searches, and the search fields (absent or null -> NULL)."""
    keep = [c for c in parsed.columns if c not in ("payloads", "status", "reason")]
    flat = F.flatten(
        F.transform(
            F.col("payloads"),
            lambda p: F.transform(
                F.coalesce(p["payload"]["trending_searches"], F.array().cast(_SEARCHES_TYPE)),
                lambda s: F.struct(p["snapshot_date"].alias("snapshot_date"), s.alias("s")),
            ),
        )
    )
    exploded = parsed.filter(F.col("status") == "ok").select(
        *keep, F.posexplode(flat).alias("position", "_x")
    )
    return exploded.select(
        *keep,
        region_from_path("path").alias("region"),
        F.col("_x.snapshot_date").alias("snapshot_date"),
        F.col("position"),
        *[F.col("_x.s")[f].alias(f) for f in SEARCH_FIELDS],
    )


def error_payloads(parsed: DataFrame) -> DataFrame:
    """Payloads that carry an ``error`` message: path, element and the message."""
    return payloads(parsed).filter(F.col("payload.error").isNotNull()).select(
        "path", "element", F.col("payload.error").alias("error")
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Files that could not be read: path and reason."""
    cols = [c for c in ("path", "file_id", "modified_at") if c in parsed.columns]
    return parsed.filter(F.col("status") == "bad").select(*cols, "reason")


def read_snapshots(files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse landed snapshot files: ``(searches, quarantined, errors)``."""
    parsed = parse_files(files)
    return searches(parsed), quarantine(parsed), error_payloads(parsed)


def latest_file(files: DataFrame) -> DataFrame:
    """The most recently modified file (ties to the greatest path), even when empty.

    The choice reads only ``path`` and ``modified_at``; the body of the chosen
    file alone is then parsed.
    """
    newest = files.agg(
        F.max_by("path", F.struct("modified_at", "path")).alias("path")
    )
    return files.join(newest, "path", "left_semi")


def week_history(files: DataFrame, last_day: str | None = None) -> DataFrame:
    """Searches of the newest file that holds any, per region and each of the seven days up to ``last_day``
    (by default the latest day of all files), with ``day``.

    A file's day is its UTC modification date. Only the week's bodies are parsed."""
    day = utc_date("modified_at")
    end = F.lit(last_day or files.agg(F.max(day)).first()[0]).cast("date")
    week = files.filter((day <= end) & (day > F.date_sub(end, 7)))
    parsed = parse_files(week).withColumn("day", day)
    found = searches(parsed)
    newest = found.groupBy("region", "day").agg(F.max(F.struct("modified_at", "path")).alias("newest"))
    return found.join(newest.select("newest.path").distinct(), "path", "left_semi")


def history_documents(history: DataFrame) -> DataFrame:
    """One document per region in the list shape of the landed files: ``region`` and ``body``, an element per day.

    A document holds a week of one region, so its size does not grow with the table."""
    search = F.struct(*SEARCH_FIELDS)
    days = history.groupBy("region", "day").agg(F.sort_array(F.collect_list(F.struct("position", search.alias("s")))).alias("found"))
    element = F.struct(
        F.col("day").cast("string").alias("date"), F.struct(F.transform("found", lambda x: x["s"]).alias("trending_searches")).alias("data")
    )
    return days.groupBy("region").agg(F.sort_array(F.collect_list(F.struct("day", element.alias("e")))).alias("days")).select(
        "region", F.to_json(F.transform("days", lambda d: d["e"])).alias("body")
    )
