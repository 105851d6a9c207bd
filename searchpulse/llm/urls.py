"""URL rules, with trust that spreads over the links between hosts.

A rule names a host suffix and a path prefix and allows or blocks what fits it; the longest
rule that fits a URL decides. URLs that no rule fits are judged by their host. Trust starts at
hosts with allowed pages and follows links forward, as personalised PageRank: whom a good host links
to is likely good. Distrust starts at hosts with blocked pages and follows links backward: who links
to a bad host is likely bad. A host is blocked when its distrust exceeds its trust. Edges are
links between pages of different hosts, and the tie between a host and its parent
domain, so hosts without links are judged by their neighbours.

Everything runs on DataFrame functions. A rank is one number per host, reduced map-side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchpulse.session import ensure_checkpoint_dir

DAMPING = 0.85
TOLERANCE = 1e-6  # rank that a few more rounds may still add, summed over all hosts
ROUNDS = 4  # between looks at what is still moving
TASK_ROWS = 200_000  # edges or ranks that one task takes in a round
LINKS = r"""(?i)href\s*=\s*["']?([a-z][a-z0-9+.-]*://[^"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """``host`` and its subdomains, paths that start with ``path``, and the verdict."""

    host: str
    path: str
    allow: bool


RULES = (
    Rule("org", "/", True),
    Rule("example.org", "/es/", False),
    Rule("example.org", "/en/1", False),
    Rule("com", "/fr/", True),
    Rule("com", "/de/", False),
)


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, A-Z lower-cased."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(
        F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit("")
    )


def path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def best_rule(host_: Column, path_: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits as a struct of ``rule`` and ``allow``, else NULL."""
    chosen = F.lit(None).cast("struct<rule:string,allow:boolean>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host_ == r.host) | host_.endswith("." + r.host)) & path_.startswith(r.path)
        chosen = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.allow).alias("allow"))).otherwise(chosen)
    return chosen


def parents(host_: Column) -> Column:
    """Each domain from a host up to three labels (``a``) with its parent domain (``b``)."""
    labels = F.split(host_, r"\.")
    domain = lambda at: F.array_join(F.slice(labels, at, F.size(labels)), ".")
    starts = F.when(F.size(labels) > 2, F.sequence(F.lit(1), F.size(labels) - 2))
    return F.transform(starts, lambda at: F.struct(domain(at).alias("a"), domain(at + 1).alias("b")))


def host_edges(pages: DataFrame) -> DataFrame:
    """Directed edges ``a``, ``b`` between hosts with ``weight``.

    ``pages`` has ``host`` and ``html``. Every page linking to another host adds one to their edge. A host
    and its parent domain are tied both ways, and so are all domains above it, with or without pages."""
    linked = pages.select(F.col("host").alias("a"), F.explode(F.array_distinct(
        F.transform(F.regexp_extract_all("html", F.lit(LINKS), F.lit(1)), host)
    )).alias("b"))
    hosts = linked.select(F.col("b").alias("a")).unionByName(pages.select(F.col("host").alias("a"))).distinct()
    up = hosts.select(F.inline(parents(F.col("a")))).distinct()
    ties = up.unionByName(up.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return linked.unionByName(ties).filter((F.col("a") != F.col("b")) & (F.col("a") != "") & (F.col("b") != "")).groupBy(
        "a", "b"
    ).agg(F.count(F.lit(1)).alias("weight"))


def _stored(df: DataFrame) -> DataFrame:
    """``df``, computed once, in as many partitions as its rows are worth.

    A shuffle writes files per partition that it reads, so many rounds over many nearly empty ones would fill disks."""
    df = df.checkpoint(eager=True)
    return df.coalesce(df.count() // TASK_ROWS + 1)


def spread(edges: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank: ``host`` and ``trust`` and ``distrust`` of every host.

    ``seeds`` has ``host``, ``good`` and ``bad`` (page counts). Trust follows edges, distrust their reverse;
    each sums to one at most. Ranks only grow from round to round. It ends when their sum grows by less than
    ``tolerance`` and no further host is reached."""
    ensure_checkpoint_dir(edges.sparkSession)
    totals = seeds.agg(F.sum("good").alias("g"), F.sum("bad").alias("b")).first()
    start = seeds.select(F.col("host"), F.lit("trust").alias("kind"), (F.col("good") / F.lit(totals.g or 1)).alias("seed")).unionByName(
        seeds.select(F.col("host"), F.lit("distrust").alias("kind"), (F.col("bad") / F.lit(totals.b or 1)).alias("seed"))
    ).filter("seed > 0")
    both = edges.select(F.col("a"), F.col("b"), "weight", F.lit("trust").alias("kind")).unionByName(
        edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight", F.lit("distrust").alias("kind"))
    )
    sums = both.groupBy("a", "kind").agg(F.sum("weight").alias("total"))
    steps = _stored(both.join(sums, ["a", "kind"]).select(
        F.col("a").alias("host"), "kind", "b", (DAMPING * F.col("weight") / F.col("total")).alias("share")
    ))
    fresh = _stored(start.select("host", "kind", (F.col("seed") * (1 - DAMPING)).alias("rank")))
    ranks, total, reached = fresh, 0.0, -1
    while True:
        for _ in range(ROUNDS):
            moved = steps.join(ranks, ["host", "kind"]).select(F.col("b").alias("host"), "kind", (F.col("rank") * F.col("share")).alias("rank"))
            ranks = moved.unionByName(fresh).groupBy("host", "kind").agg(F.sum("rank").alias("rank"))
        ranks = ranks.coalesce(steps.rdd.getNumPartitions()).checkpoint(eager=True)
        now = ranks.agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("total"), F.count(F.lit(1)).alias("reached")).first()
        if now.reached == reached and now.total - total < tolerance:
            break
        total, reached = now.total, now.reached
    pick = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    return ranks.groupBy("host").agg(pick("trust"), pick("distrust"))


def judge_pages(
    pages: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Per row of ``pages``: its id, ``host``, ``path``, ``rule`` (NULL if none fits), ``verdict``, ``trust`` and ``distrust``.

    A NULL URL or one without ``://`` has an empty host and path, fits no rule and is blocked, as nothing vouches
    for it. A host that no trust or distrust reaches is allowed. Repeated rows stay; an empty table gives an
    empty result."""
    read = pages.select(F.col(id_col).alias("id"), host(F.col(url_col)).alias("host"), path(F.col(url_col)).alias("path"), F.col(html_col).alias("html"))
    ruled = read.withColumn("best", best_rule(F.col("host"), F.col("path"), rules))
    seeds = ruled.filter(F.col("host") != "").groupBy("host").agg(
        F.count_if(F.col("best.allow")).alias("good"), F.count_if(~F.col("best.allow")).alias("bad")
    )
    ranks = spread(host_edges(read), seeds).checkpoint(eager=True)
    zero = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    allowed = F.coalesce(F.col("best.allow"), (F.col("host") != "") & (zero("distrust") <= zero("trust")))
    return ruled.drop("html").join(ranks, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
        F.when(allowed, "allow").otherwise("block").alias("verdict"), zero("trust").alias("trust"), zero("distrust").alias("distrust"),
    )
