"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches.

A text is cut at line breaks and at every sentence end, so an edit moves no other cut. Each distinct piece's digest goes to
three cells of a small sketch; a cell keeps how many digests it holds, their XOR, and the XOR of
their check values. Subtracting the sketches of two versions cancels what they share. A cell
left with one digest reveals it; taking that digest out of its other cells reveals more.
When this peeling gets stuck, it is tried again with larger sketches: digests are first
dealt into enough groups, each with cells of its own. Only groups that get stuck are dealt again.

Everything is built-in column expressions; no row leaves the JVM and nothing is shuffled but
to bring each document next to its successor.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Line breaks; spaces after a stop, also one within quotes or brackets; and stops that no space follows.
# What stands before a space is only looked at once a space is found.
CUTS = (
    r"\n+| (?:(?<=[.!?\u2026\u037E\u0589\u061F\u06D4\u0964\u0965\u1362] )"
    r"|(?<=[.!?\u2026][\"')\]\u00BB\u2019\u201D] )) *|(?<=[\u3002\uFF01\uFF1F\uFF61])"
)
THIRD = 8  # cells in each third of a group
CELLS = 3 * THIRD
GROUP_DIGESTS = 8  # digests a group gets on average on the second try
HALVING_BIT = 24  # of a digest; neither its cells nor its group depend on it
ROUNDS = 8
BUCKET_ROWS = 2_000
MAX_BUCKETS = 10_000


def digests(text: Column) -> Column:
    """Distinct digests of a text's pieces; NULL counts as empty, which has one empty piece."""
    return F.array_distinct(F.transform(F.split(F.coalesce(text, F.lit("")), CUTS), lambda p: F.xxhash64(p)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _entry(digest: Column, sign: Column) -> Column:
    """A digest with its sign, its check value, and a bit for each of its cells, one in each third."""
    at = lambda third: F.shiftrightunsigned(digest, 8 + 4 * third).bitwiseAND(F.lit(THIRD - 1)).cast("int")
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), at(i) + i * THIRD) for i in range(3)]
    return F.struct(
        digest.alias("key"), sign.alias("n"), F.xxhash64(digest).alias("check"),
        bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).alias("cells"),
    )


def _add(cell: Column, entry: Column) -> Column:
    return F.struct(
        (cell["n"] + entry["n"]).alias("n"), cell["key"].bitwiseXOR(entry["key"]).alias("key"),
        cell["check"].bitwiseXOR(entry["check"]).alias("check"),
    )


def _take_in(cells: Column, entries: Column) -> Column:
    """Add entries to their cells."""
    return F.transform(cells, lambda c, i: F.aggregate(
        F.filter(entries, lambda e: F.getbit(e["cells"], i) == 1), c, _add
    ))


def _empty() -> Column:
    zero = F.lit(0).cast("long")
    return F.array_repeat(F.struct(F.lit(0).alias("n"), zero.alias("key"), zero.alias("check")), CELLS)


def sketch(found: Column, sign: int = 1) -> Column:
    """The cells of a set of digests."""
    return _let(F.transform(found, lambda d: _entry(d, F.lit(sign))), lambda es: _take_in(_empty(), es))


def subtract(one: Column, other: Column) -> Column:
    """Cells of the difference of two sketches."""
    return F.zip_with(one, other, lambda a, b: F.struct(
        (a["n"] - b["n"]).alias("n"), a["key"].bitwiseXOR(b["key"]).alias("key"),
        a["check"].bitwiseXOR(b["check"]).alias("check"),
    ))


def peel(cells: Column) -> Column:
    """Digests recovered from a difference (struct of ``cells`` left over and ``found``).

    It worked when no cell is left with content. In ``found``, ``n`` is -1 for a digest of the
    first version and 1 for one of the second: what takes it out of the difference."""
    pure = lambda cs: F.array_distinct(F.transform(
        F.filter(cs, lambda c: (F.abs(c["n"]) == 1) & (F.xxhash64(c["key"]) == c["check"])),
        lambda c: _entry(c["key"], -c["n"]),
    ))
    state = lambda cs, found: F.struct(cs.alias("cells"), found.alias("found"), pure(cs).alias("fresh"))

    def step(s: Column, _: Column) -> Column:
        after = _let(_take_in(s["cells"], s["fresh"]), lambda cs: state(cs, F.concat(s["found"], s["fresh"])))
        return F.when(F.size(s["fresh"]) == 0, s).otherwise(after)

    none = F.array().cast("array<struct<key:long,n:int,check:long,cells:long>>")
    return _let(cells, lambda cs: F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), state(cs, none), step))


def _count(peeled: Column) -> Column:
    """Number of recovered digests, or -1 if cells with content are left."""
    stuck = F.exists(peeled["cells"], lambda c: (c["n"] != 0) | (c["key"] != 0))
    return F.when(stuck, -1).otherwise(F.size(peeled["found"]))


def _changes(one: Column, other: Column) -> Column:
    """Cells of the difference of two digest sets: what subtracting their sketches gives."""
    signed = lambda found, sign: F.transform(found, lambda d: _entry(d, F.lit(sign)))
    return _let(F.concat(signed(one, 1), signed(other, -1)), lambda es: _take_in(_empty(), es))


def _dealt(one: Column, other: Column, groups: Column, group_of: Callable[[Column], Column], count: Callable) -> Column:
    """Sum of ``count`` over the groups that two digest sets are dealt into."""
    part = lambda ds, g: F.filter(ds, lambda d: group_of(d) == g)
    return F.aggregate(
        F.sequence(F.lit(0), groups - 1), F.lit(0),
        lambda total, g: total + _let(part(one, g), lambda a: _let(part(other, g), lambda b: count(a, b))),
    )


def _regrouped(one: Column, other: Column) -> Column:
    """Number of differing digests, found group by group.

    A group that gets stuck is halved. The digests of a half that gets stuck too are compared directly."""
    exact = lambda a, b: F.size(F.array_except(a, b)) + F.size(F.array_except(b, a))
    halves = lambda a, b: _dealt(a, b, F.lit(2), lambda d: F.getbit(d, F.lit(HALVING_BIT)).cast("int"), peeled(exact))

    def peeled(again: Callable) -> Callable:
        return lambda a, b: _let(_let(peel(_changes(a, b)), _count), lambda n: F.when(n >= 0, n).otherwise(again(a, b)))

    groups = F.ceil((F.size(one) + F.size(other)) / GROUP_DIGESTS).cast("int")
    return _let(groups, lambda n: _dealt(one, other, n, lambda d: F.pmod(F.shiftright(d, 33).cast("int"), n), peeled(halves)))


def difference(one: Column, other: Column, one_sketch: Column, other_sketch: Column) -> Column:
    """How many digests differ between two versions: by their sketches, or by larger ones should these get stuck."""
    found = _let(peel(subtract(one_sketch, other_sketch)), _count)
    return _let(found, lambda n: F.when(n >= 0, n).otherwise(_regrouped(one, other)))


def likeness(differing: Column, one: Column, other: Column) -> Column:
    """Share of two digest sets that they have in common, from 0 to 1."""
    return 1 - differing / (F.size(one) + F.size(other))


def as_text(cells: Column) -> Column:
    """A sketch as text: count and XOR of each cell in hexadecimal."""
    return F.array_join(F.transform(cells, lambda c: F.concat(F.lower(F.hex(c["n"])), F.lit(":"), F.lower(F.hex(c["key"])))), ".")


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text`` and ``next_text``, the text of the document with the next higher id.

    After the last comes the first. Rows without an id come last; rows with one id are ordered by
    text. Ids are numbers. Documents are dealt into ranges of ids, so texts are shuffled once, and the
    first documents of a range are also given to the range before it."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    count = rows.count()
    buckets = max(1, min(MAX_BUCKETS, count // BUCKET_ROWS))
    cuts = rows.agg(F.percentile_approx("id", [i / buckets for i in range(1, buckets)] or [0.5], 100 * buckets)).first()[0]
    cuts = sorted(set(cuts or [])) if buckets > 1 else []
    bounds = F.array(*map(F.lit, cuts)) if cuts else F.array().cast("array<long>")
    # Number of cuts below the id, found by halving.
    bucket = _position(F.col("id"), bounds, len(cuts))
    dealt = rows.withColumn("bucket", bucket)
    firsts = dealt.groupBy("bucket").agg(F.min("id").alias("first")).withColumn(
        "before", F.lag("bucket").over(Window.orderBy("bucket"))
    )
    last = F.max("bucket").over(Window.partitionBy())
    firsts = firsts.withColumn("before", F.coalesce("before", last)).select("first", "before")
    guests = rows.join(F.broadcast(firsts), F.col("id").eqNullSafe(F.col("first"))).select(
        "id", "text", F.col("before").alias("bucket"), F.lit(True).alias("guest")
    )
    order = Window.partitionBy("bucket").orderBy("guest", F.col("id").asc_nulls_last(), "text")
    both = dealt.withColumn("guest", F.lit(False)).unionByName(guests)
    return both.withColumn("next_text", F.lead("text").over(order)).filter(~F.col("guest")).select(
        "id", "text", "next_text"
    )


def _position(value: Column, bounds: Column, count: int) -> Column:
    low = F.lit(0)
    step = 1 << max(count.bit_length() - 1, 0)
    if not count:
        return low
    found = F.aggregate(
        F.array(*[F.lit(step >> i) for i in range(step.bit_length())]), low,
        lambda at, jump: F.when((at + jump <= count) & (F.try_element_at(bounds, at + jump) <= value), at + jump).otherwise(at),
    )
    return F.when(value.isNull(), F.lit(count)).otherwise(found)


def compare_versions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare them.

    The edited version has its last half, rounded down, replaced by as many characters from the
    start of the next document. Returns the id, ``n_chars``, ``edited`` (the text), ``fingerprint``,
    ``edited_fingerprint``, and the likeness ``near_edited`` and ``near_next``. NULL is an empty text; repeated
    rows stay; an empty table gives an empty result."""
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next_text"), F.lit(1), half)
    )
    rows = with_next(docs, id_col, text_col).select(
        F.col("id").alias(id_col), F.length("text").cast("long").alias("n_chars"), edited.alias("edited"),
        digests(F.col("text")).alias("own_digests"), digests(edited).alias("edited_digests"),
        digests(F.col("next_text")).alias("next_digests"),
    )
    for name in ("own", "edited", "next"):
        rows = rows.withColumn(f"{name}_sketch", sketch(F.col(f"{name}_digests")))
    near = lambda other: likeness(
        difference(*(F.col(f"{v}_{part}") for part in ("digests", "sketch") for v in ("own", other))),
        F.col("own_digests"), F.col(f"{other}_digests"),
    )
    return rows.select(
        id_col, "n_chars", "edited", as_text(F.col("own_sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        near("edited").alias("near_edited"), near("next").alias("near_next"),
    )
