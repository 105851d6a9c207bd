"""One common scale for interest responses that were each scaled to their own peak.

Two responses that score the same keyword, place and week tell how their scales compare. Over all such
observations this is a least-squares problem in the logarithms: find a factor for each response so that scores of
one observation agree. The unknowns are linked like a graph, so no response can be solved alone, and the system
is as large as the table. It is solved by conjugate gradients whose vectors and products are DataFrames.

Observations made by exactly the same responses say the same about the factors, apart from a constant. They are merged into *cells* first,
which leaves far fewer rows for the iterations.

All joins shuffle both sides. Every table here grows with the responses, and a broadcast would collect one on the driver in each step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchpulse.operators.graph import component_stars
from searchpulse.session import ensure_checkpoint_dir
from searchpulse.sources.interest import interest_points

# The solver stops once its last steps lowered the misfit by less than this share of it, or this much per observation.
SHARE = 1e-3
PER_OBSERVATION = 1e-7
STEPS_LOOKED_AT = 4
CELL = ("place", "members")


def observations(responses: DataFrame) -> DataFrame:
    """``response_id``, the hashes ``place`` (of geo and keyword) and ``week`` (of all three) and ``x``, the logarithm, of every score above 0."""
    return interest_points(responses).filter(F.col("interest_value") > 0).select(
        "response_id", F.xxhash64("geo", "keyword").alias("place"), F.xxhash64("date", "keyword", "geo").alias("week"),
        F.log(F.col("interest_value").cast("double")).alias("x"),
    )


def _cells(seen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells with several responses (``response_id``, how often it is there as ``times``), and per response ``pull``:
    by how much the means of its observations lie above it, and its share ``misfit``."""
    weeks = seen.groupBy("place", "week").agg(
        F.avg("x").alias("mean"), F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("response_id").cast("decimal(38,0)")).cast("string").alias("members"),
    ).filter(F.col("n") > 1)
    met = seen.join(weeks.hint("merge"), ["place", "week"]).groupBy(*CELL, "response_id").agg(
        F.count(F.lit(1)).alias("times"), F.sum(F.col("mean") - F.col("x")).alias("pull"),
        F.sum(F.pow(F.col("mean") - F.col("x"), F.lit(2))).alias("misfit"),
    ).checkpoint(eager=True)
    return met.select(*CELL, "response_id", "times"), met.groupBy("response_id").agg(
        F.sum("pull").alias("pull"), F.sum("misfit").alias("misfit")
    )


def _product(cells: DataFrame, vector: DataFrame) -> DataFrame:
    """The system's matrix times ``vector`` (``response_id``, ``v``), as ``product``: how far each response lies from the
    means of its cells."""
    placed = cells.join(vector.hint("merge"), "response_id")
    means = placed.groupBy(*CELL).agg((F.sum(F.col("times") * F.col("v")) / F.sum("times")).alias("mean"))
    return placed.join(means.hint("merge"), list(CELL)).groupBy("response_id").agg(
        F.sum(F.col("times") * (F.col("v") - F.col("mean"))).alias("product")
    )


def solve(cells: DataFrame, pulls: DataFrame) -> DataFrame:
    """Logarithms ``x`` of the factors with the least misfit, up to a constant per component."""
    sizes = cells.groupBy(*CELL).agg(F.sum("times").alias("size"))
    weights = cells.join(sizes.hint("merge"), list(CELL)).groupBy("response_id").agg(
        F.sum(F.col("times") * (1 - F.col("times") / F.col("size"))).alias("weight")
    )
    # A response that only ever meets itself has no weight and keeps its scale.
    state = pulls.join(weights.hint("merge"), "response_id").filter(F.col("weight") > 1e-9).select(
        "response_id", "weight", F.lit(0.0).alias("x"), F.col("pull").alias("rest"), (F.col("pull") / F.col("weight")).alias("v"),
    ).checkpoint(eager=True)
    first = pulls.agg(F.coalesce(F.sum("misfit"), F.lit(0.0)).alias("misfit")).first()
    misfit, count = first["misfit"], cells.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    energy = state.agg(F.coalesce(F.sum(F.col("rest") * F.col("v")), F.lit(0.0))).first()[0]
    gains = []
    while energy > 1e-18 * (1 + count):
        moved = state.join(_product(cells, state.select("response_id", "v")).hint("merge"), "response_id").checkpoint(eager=True)
        p, rest = F.col("product"), F.col("rest")
        sums = moved.agg(
            F.sum(F.col("v") * p).alias("along"), F.sum(rest * rest / F.col("weight")).alias("a"),
            F.sum(rest * p / F.col("weight")).alias("b"), F.sum(p * p / F.col("weight")).alias("c"),
        ).first()
        if sums["along"] <= 0:
            break
        step = energy / sums["along"]
        left = max(sums["a"] - 2 * step * sums["b"] + step * step * sums["c"], 0.0)
        new_rest = rest - step * p
        state = moved.select(
            "response_id", "weight", (F.col("x") + step * F.col("v")).alias("x"), new_rest.alias("rest"),
            (new_rest / F.col("weight") + left / energy * F.col("v")).alias("v"),
        )
        # Each step lowers the misfit by exactly this much.
        gains.append(step * energy)
        misfit, energy = misfit - gains[-1], left
        if len(gains) >= STEPS_LOOKED_AT and sum(gains[-STEPS_LOOKED_AT:]) <= SHARE * max(misfit, 0) + PER_OBSERVATION * count:
            break
    return state.select("response_id", "x")


def comparable_factors(responses: DataFrame) -> DataFrame:
    """Per response: ``response_id``, ``geo``, ``component`` (the smallest response linked to it through shared
    observations) and ``factor``, by which its scores are to be multiplied. The factor of that smallest response is 1.

    An observation is a score above 0 of a response without error, by geo, date and keyword as written. A
    response without one has neither component nor factor; one that shares none has itself and 1."""
    ensure_checkpoint_dir(responses.sparkSession)
    seen = observations(responses).checkpoint(eager=True)
    cells, pulls = _cells(seen)
    hubs = cells.groupBy(*CELL).agg(F.min("response_id").alias("b"))
    links = cells.join(hubs.hint("merge"), list(CELL)).select(F.col("response_id").alias("a"), "b")
    stars = component_stars(links).select(F.col("a").alias("response_id"), F.col("b").alias("least"))
    solved = solve(cells, pulls).checkpoint(eager=True)
    placed = seen.select("response_id").distinct().join(stars.hint("merge"), "response_id", "left").join(
        solved.hint("merge"), "response_id", "left"
    ).select("response_id", F.coalesce("least", "response_id").alias("component"), F.coalesce("x", F.lit(0.0)).alias("x"))
    base = placed.filter(F.col("response_id") == F.col("component")).select("component", F.col("x").alias("base"))
    factors = placed.join(base.hint("merge"), "component").select("response_id", "component", F.exp(F.col("x") - F.col("base")).alias("factor"))
    return responses.select("response_id", "geo").join(factors.hint("merge"), "response_id", "left")


def rescaled_interest(responses: DataFrame, factors: DataFrame) -> DataFrame:
    """The long series with ``comparable_value`` = score x factor, zero and NULL scores included."""
    return interest_points(responses).join(factors.select("response_id", "component", "factor").hint("merge"), "response_id", "left").withColumn(
        "comparable_value", F.col("interest_value") * F.col("factor")
    )
