"""Column expressions shared by the reports.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``yyyy-MM-dd H:mm:ss``: an hour of one or two digits, minutes and seconds of two.
ACTION_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"
ACTION_TIME_FORMAT = "yyyy-MM-dd H:mm:ss"
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER_TOKEN = r"^-?[0-9]+\z"


def parse_action_time(c: Column) -> Column:
    """The timestamp of an action time string, or null when it is not a valid
    ``yyyy-MM-dd H:mm:ss`` time (impossible dates and hours above 23 fail)."""
    return F.when(c.rlike(ACTION_TIME_PATTERN),
                  F.try_to_timestamp(c, F.lit(ACTION_TIME_FORMAT)))


def parse_day(c: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """The date of a day string of the given pattern, or null when invalid."""
    pattern = DAY_PATTERN if fmt == "yyyy-MM-dd" else r"^[0-9]{8}\z"
    return F.when(c.rlike(pattern), F.try_to_date(c, fmt))


def id_list(c: Column) -> Column:
    """A comma-separated id list as ``array<bigint>``: elements are trimmed of
    spaces, empty or non-integer elements dropped, order and repeats kept.
    A null list stays null; a list with nothing left is an empty array."""
    parsed = F.transform(
        F.split(c, ","),
        lambda e: F.when(F.trim(e).rlike(INTEGER_TOKEN), F.trim(e).try_cast("bigint")),
    )
    return F.filter(parsed, lambda e: e.isNotNull())


def missing_as_null(c: Column, marker: int = -1) -> Column:
    """Replaces the ``-1`` marker of an absent click id by null."""
    return F.when(c != F.lit(marker), c)


def integer_div(a: Column, b: Column) -> Column:
    """Exact integer division ``a div b`` of non-negative integers, as
    ``decimal(38,0)``; no floating point is involved."""
    a = a.cast("decimal(38,0)")
    b = b.cast("decimal(38,0)")
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def half_up_ratio(part: Column, total: Column, places: int = 2) -> Column:
    """``part / total`` rounded half up on the exact fraction, as a double.
    Computed in integers, so 29/200 gives 0.15 and 1/8 gives 0.13; a zero
    total gives 0.0."""
    scale = 10 ** places
    units = integer_div(part * F.lit(2 * scale) + total, total * F.lit(2))
    return (F.when(total == 0, F.lit(0.0))
            .otherwise(units.cast("double") / F.lit(float(scale))))


def fixed_point(num: Column, den: Column, places: int = 6) -> Column:
    """``num / den`` rounded half up to ``places`` decimals and written in plain
    notation with exactly that many digits after the point; null when
    ``den`` is 0 or null.  Exact for non-negative integer inputs."""
    scale = 10 ** places
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    units = integer_div(n * F.lit(2 * scale) + d, d * F.lit(2))
    whole = integer_div(units, F.lit(scale))
    frac = (units - whole * F.lit(scale)).cast("bigint")
    text = F.concat(whole.cast("string"), F.lit("."),
                    F.lpad(frac.cast("string"), places, "0"))
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("string")).otherwise(text)


def sorted_distinct(c: Column) -> Column:
    """Aggregate: the distinct non-null values of a group, sorted ascending
    (strings by code point)."""
    return F.array_sort(F.collect_set(c))


def concat_distinct(c: Column, sep: str = ",") -> Column:
    """Aggregate: the distinct non-null strings of a group, sorted by code point
    and joined by ``sep``."""
    return F.array_join(F.array_sort(F.collect_set(c)), sep)
