"""Column expressions for parsing, normalising and matching.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; the ``try_`` forms keep ANSI mode from failing
a job on one bad value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A week date: YYYY-MM-DD, optionally followed by a space and anything (a time).
WEEK_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( .*)?$"

# The region is the folder after landing/trending_now/ in a snapshot path.
REGION_PATTERN = r"landing/trending_now/([^/]+)/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_week_date(c: Column | str) -> Column:
    """Text -> date for ``YYYY-MM-DD`` with an optional trailing time; other text is NULL.

    The shape test pins four-two-two digits (so '2024-1-5' or ' 2024-01-05'
    are rejected); the cast then rejects impossible dates such as 2023-13-01.
    A plain cast is several times cheaper than a pattern-based parse.
    """
    c = _col(c)
    return F.when(
        c.rlike(WEEK_DATE_PATTERN),
        F.substring(c, 1, 10).try_cast("date"),
    )


def plain_week_date(c: Column | str) -> Column:
    """The date of a text that is just ``YYYY-MM-DD``, or that at midnight; NULL says nothing about other text.

    Needs no pattern, for steps that see every row: with hyphens in place and a digit at the end,
    the cast takes only digits elsewhere.
    """
    c = _col(c)
    usual = (F.octet_length(c) == 10) | ((F.octet_length(c) == 19) & c.endswith(" 00:00:00"))
    # Finding a hyphen copies no text, unlike taking a substring.
    shaped = (F.instr(c, "-") == 5) & (F.locate("-", c, 8) == 8) & F.substring(c, 10, 1).between("0", "9")
    return F.when(usual & shaped, F.substring(c, 1, 10).try_cast("date"))


def normalize_keyword(c: Column | str) -> Column:
    """Lower-case, then strip leading and trailing spaces (tabs are kept)."""
    return F.trim(F.lower(_col(c)))


normalize_query = normalize_keyword


def to_int_score(c: Column | str) -> Column:
    """Any score text or number -> int; '12.7' becomes 12, junk becomes NULL."""
    return _col(c).try_cast("double").try_cast("int")


def round2(c: Column | str) -> Column:
    """Round half-up to 2 places on the value's shortest decimal form (1.005 -> 1.01)."""
    return F.round(_col(c), 2)


def growth_pct(cur: Column | str, prev: Column | str) -> Column:
    """Percentage change rounded to 2 places; NULL when ``prev`` is NULL or 0."""
    cur, prev = _col(cur), _col(prev)
    return F.round(F.try_divide(cur - prev, F.nullif(prev, F.lit(0.0))) * 100.0, 2)


def month_start(c: Column | str) -> Column:
    """First day of the value's month, as a date."""
    return F.trunc(_col(c), "MM")


def region_from_path(c: Column | str) -> Column:
    region = F.regexp_extract(_col(c), REGION_PATTERN, 1)
    return F.when(region != "", region)


def contains_any(c: Column | str, terms: Iterable[str]) -> Column:
    """True when the lower-cased text contains any term as a substring; NULL text is false."""
    lowered = F.lower(_col(c))
    hit = None
    for term in terms:
        test = lowered.contains(term.lower())
        hit = test if hit is None else (hit | test)
    if hit is None:
        return F.lit(False)
    return F.coalesce(hit, F.lit(False))


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / micros_per_day).cast("int"))
