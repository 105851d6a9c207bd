"""Benchmark passages in training documents, found through a positional inverted index.

A benchmark item is cut into windows of ten consecutive words. For each window the terms are
ranked by how often they occur in all documents. The index stores where the two rarest terms of each
window stand: one posting per document and position. Shifted by the term's place in
the window, a posting says where the window would begin. Where both lists agree, the
window's ten words are compared with the document's. Common words therefore never
bring documents together, and no pair of texts is compared in full.

Everything runs on DataFrame functions. Terms and windows are broadcast only when their
measured size is small; beyond that they are joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchpulse.llm.learning import free_name
from searchpulse.session import ensure_checkpoint_dir

WINDOW_WORDS = 10
ANCHORS = 2
BROADCAST_BYTES = 32 << 20
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def words(text: Column) -> Column:
    """Words of a text behind an empty first element, so positions count from 1.

    A word is a run of ASCII letters and digits and any characters beyond ASCII. A text that ends in
    a separator has an empty last element too. Case is kept."""
    return F.split(F.concat(F.lit(" "), F.coalesce(text, F.lit(""))), SEPARATORS)


def word_count(found: Column) -> Column:
    """Number of words in the result of :func:`words`."""
    return (F.size(found) - 1 - (F.element_at(found, -1) == "").cast("int")).cast("long")


def small(df: DataFrame, text: Column) -> DataFrame:
    """``df`` marked for broadcast if its rows, of which ``text`` is the long part, take at most 32 MB."""
    size = df.agg(F.sum(F.octet_length(text) + 64)).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def windows(items: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """``item`` and ``window`` (array of words) of each item; a shorter item is one window."""
    cut = items.select(F.col(id_col).alias("item"), words(lower_ascii(F.col(text_col))).alias("w")).select(
        "item", F.expr("filter(w, x -> x != '')").alias("w")
    ).filter(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    return cut.select("item", "w", F.explode(starts).alias("at")).select(
        "item", F.slice("w", F.col("at"), F.lit(size)).alias("window")
    ).distinct()


def _tokens(docs: DataFrame, *keep: str) -> DataFrame:
    return docs.select(*keep, F.posexplode(words(F.col("text"))).alias("at", "raw")).select(
        *keep, "at", lower_ascii(F.col("raw")).alias("term")
    )


def anchors(distinct: DataFrame, docs: DataFrame) -> DataFrame:
    """The rarest terms of each window over all documents: ``window_id``, ``rank``, ``term``, ``place``.

    ``place`` counts from 0. Windows with a term that no document has are left out."""
    placed = distinct.select("window_id", F.size("window").alias("size"), F.posexplode("window").alias("place", "term"))
    terms = placed.select("term").distinct().checkpoint(eager=True)
    counts = _tokens(docs).join(small(terms, F.col("term")), "term").groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("window_id").orderBy("n", "term", "place")
    known = placed.join(counts, "term").withColumn("rank", F.row_number().over(order)).withColumn(
        "known", F.count(F.lit(1)).over(Window.partitionBy("window_id"))
    )
    return known.filter((F.col("known") == F.col("size")) & (F.col("rank") <= ANCHORS)).select(
        "window_id", "rank", "term", "place", "size"
    )


def phrase_matches(
    docs: DataFrame, items: DataFrame, item_id: str = "item_id", item_text: str = "text", size: int = WINDOW_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Exact occurrences of the items' windows, and the items of each window.

    ``docs`` has ``text`` and ``row``, a number that only equal rows share. The first result has
    its other columns, ``n_words`` and ``hits``, an array of (``at``, ``window_id``, ``size``); the second
    has ``window_id`` and ``item``."""
    ensure_checkpoint_dir(docs.sparkSession)
    cut = windows(items, item_id, item_text, size).withColumn("window_id", F.xxhash64("window")).checkpoint(eager=True)
    distinct = cut.groupBy("window_id").agg(F.first("window").alias("window"))
    found = anchors(distinct, docs).checkpoint(eager=True)
    wanted = small(found.select("term").distinct(), F.col("term"))
    postings = _tokens(docs, "row").join(wanted, "term").checkpoint(eager=True)
    begins = postings.join(small(found, F.col("term")), "term").select(
        "row", "window_id", "rank", "size", (F.col("at") - F.col("place")).alias("at")
    ).filter(F.col("at") > 0)
    # Both lists of a window agree on where it begins; a window of one word has one list.
    agreed = begins.groupBy("row", "at", "window_id", "size").agg(F.count_distinct("rank").alias("lists")).filter(
        F.col("lists") == F.least("size", F.lit(ANCHORS))
    )
    candidates = agreed.join(small(distinct, F.array_join("window", " ")), "window_id").groupBy("row").agg(
        F.collect_list(F.struct("at", "window_id", "window")).alias("candidates")
    )
    checked = docs.join(candidates, "row", "left").withColumn("w", words(F.col("text")))
    here = lambda w, c: F.forall(
        F.sequence(F.lit(1), F.size(c["window"])),
        lambda k: lower_ascii(F.try_element_at(w, c["at"] + k)) == F.element_at(c["window"], k),
    )
    none = F.array().cast("array<struct<at:int,window_id:bigint,window:array<string>>>")
    hits = checked.select(*docs.drop("text").columns, word_count(F.col("w")).alias("n_words"), F.transform(
        F.filter(F.coalesce("candidates", none), lambda c: F.coalesce(here(F.col("w"), c), F.lit(False))),
        lambda c: F.struct(c["at"].alias("at"), c["window_id"].alias("window_id"), F.size(c["window"]).alias("size")),
    ).alias("hits"))
    # Saved here, so that no later filter makes Spark split the texts again for every candidate.
    return hits.checkpoint(eager=True), cut.select("window_id", "item")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id: str = "item_id", item_text: str = "text", size: int = WINDOW_WORDS,
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_words``, ``n_hit`` (words inside a window of the benchmark),
    ``items`` (ids as text, sorted) and ``hits`` (where each window begins).

    NULL, empty and word-free texts have no words and no hits. Items without words have no
    windows. Repeated rows stay, NULL ids too; an empty table on either side gives no hits."""
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found, owners = phrase_matches(rows.withColumn("row", F.xxhash64("_id", "text")), benchmark, item_id, item_text, size)
    seen = found.select("row", F.explode("hits.window_id").alias("window_id")).distinct()
    items = seen.join(owners, "window_id").groupBy("row").agg(
        F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items")
    )
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["at"], h["at"] + h["size"] - 1))))
    return found.join(items, "row", "left").select(
        F.col("_id").alias(id_col), "n_words", F.size(covered).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), "hits",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id: str = "item_id", item_text: str = "text", size: int = WINDOW_WORDS,
) -> DataFrame:
    """``docs`` without the rows that hold a benchmark window; all columns stay as they are."""
    own = free_name(docs, "_row")
    keyed = docs.withColumn(own, F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))))
    rows = keyed.select(F.col(own).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found, _ = phrase_matches(rows, benchmark, item_id, item_text, size)
    hit = found.filter(F.size("hits") > 0).select(F.col("row").alias(own)).distinct().checkpoint(eager=True)
    return keyed.join(hit, own, "left_anti").drop(own)
