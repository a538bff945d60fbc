"""Column expressions: value maps, surrogate keys, UTC calendar parts and ratios.

Everything here builds a ``Column`` from built-in Spark functions, so it stays
inside whole-stage code generation and needs no Python at run time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,9)"
MONEY_TOTAL = "decimal(38,9)"
MICROS_PER_DAY = 86_400_000_000


def col_of(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def standardize(c: str | Column, mapping: Mapping[str, Sequence[str]], default: str | Column | None) -> Column:
    """Map the lower-cased, untrimmed value through ``mapping`` (label -> synonyms).

    ``default`` is a literal label for closed enums, or a Column (for example the
    lower-cased input) for open enums; NULL input always takes the default.
    """
    low = F.lower(col_of(c))
    out = None
    for label, synonyms in mapping.items():
        cond = low.isin(list(synonyms))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    fallback = default if isinstance(default, Column) else F.lit(default)
    return fallback if out is None else out.otherwise(fallback)


def surrogate_key(c: str | Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 natural key (NULL stays NULL)."""
    return F.md5(col_of(c).cast("string"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp instant in UTC, whatever the session zone."""
    days = F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def date_key(d: str | Column) -> Column:
    """'yyyyMMdd' text key of a date."""
    return F.date_format(col_of(d), "yyyyMMdd")


def sunday_week(d: str | Column) -> Column:
    """Week of the year with weeks starting on Sunday; days before the first Sunday are week 0."""
    d = col_of(d)
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("long")


def pct(a: str | Column, b: str | Column) -> Column:
    """round(a / b * 100, 2) as a double, halves away from zero, NULL when b is 0 or NULL.

    Hundredths of a percent are counted in whole numbers, so the quotient is
    rounded once: the integer part of (20000 * |a| + |b|) / (2 * |b|).
    """
    a_dec, b_dec = col_of(a).cast(MONEY), col_of(b).cast(MONEY)
    top, bottom = F.abs(a_dec), F.abs(F.when(b_dec != 0, b_dec))
    hundredths = F.call_function("div", top * F.lit(20000) + bottom, bottom * F.lit(2))
    return (F.signum(a_dec) * F.signum(b_dec) * hundredths / F.lit(100)).cast("double")


def exact_avg(c: str | Column) -> Column:
    """Average of a decimal column, exact and rounded half away from zero to 9 places.

    ``avg`` on decimals rounds at 13 places and a second rounding to 9 could
    then be off by one unit; dividing the exact sum by the count rounds once.
    """
    c = col_of(c)
    n = F.count(c)
    return (F.sum(c).cast(MONEY_TOTAL) / F.when(n > 0, n).cast("decimal(20,0)")).cast(MONEY_TOTAL)


def money_sum(c: str | Column) -> Column:
    """Exact decimal sum as decimal(38,9); NULL over no values."""
    return F.sum(col_of(c)).cast(MONEY_TOTAL)


def money_difference(first: str | Column, *others: str | Column) -> Column:
    """first - others..., exact to 9 places, as decimal(38,9).

    Spark trims a difference of two decimal(38,9) values to 8 places, so the
    operands are narrowed to decimal(28,9) (19 integer digits; ANSI mode
    raises on overflow rather than losing digits).
    """
    out = col_of(first).cast(MONEY)
    for o in others:
        out = out - col_of(o).cast(MONEY)
    return out.cast(MONEY_TOTAL)


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true; NULL over empty input (like SUM of CASE)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def sum_where(cond: Column, value: str | Column) -> Column:
    """Sum of ``value`` over rows where ``cond`` is true, 0 when none match."""
    return F.sum(F.when(cond, col_of(value)).otherwise(F.lit(0))).cast(MONEY_TOTAL)


def to_as_of(as_of: datetime | str | None) -> datetime:
    """Normalise an as-of instant to an aware UTC ``datetime`` (default: now)."""
    if as_of is None:
        return datetime.now(timezone.utc)
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def as_of_micros(as_of: datetime) -> int:
    """Microseconds since the Unix epoch of an aware instant."""
    delta = as_of - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def as_of_timestamp(as_of: datetime) -> Column:
    """The as-of instant as a timestamp literal."""
    return F.timestamp_micros(F.lit(as_of_micros(as_of)))


def as_of_date(as_of: datetime) -> date:
    """The UTC calendar date of the as-of instant."""
    return as_of.astimezone(timezone.utc).date()


def updated_within(ts: str | Column, as_of: datetime, days: int) -> Column:
    """ts >= as_of - days (exact 24-hour days), false when ts is NULL."""
    bound = as_of_micros(as_of) - days * MICROS_PER_DAY
    return F.coalesce(F.unix_micros(col_of(ts)) >= F.lit(bound), F.lit(False))
