"""Column expressions. All of them are built-in Spark expressions, so they stay inside
whole-stage code generation; none of them calls back into Python."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_MINUTE = 60_000_000

# Decimal used to average measures exactly before the final rounding. Fifteen places keep the
# shortest decimal form of any double minute value; 23 integer digits hold the largest sums.
EXACT_DECIMAL = T.DecimalType(38, 15)

# White space stripped from landed lines: Unicode White_Space plus the ASCII separators
# U+001C-U+001F, which is what Python's str.strip() removes.
_EDGE_WHITESPACE = r"(?U)^[\s\x{1c}-\x{1f}]++|[\s\x{1c}-\x{1f}]++$"

# 'YYYY-MM-DD HH:MM:SS[.fraction] UTC', the only timestamp form of the export.
_UTC_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)? UTC$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, CR, LF, Unicode)."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def has_text(c: Column | str) -> Column:
    """True when the value, NULL read as '' and spaces trimmed at both ends, is not ''."""
    return F.trim(F.coalesce(_col(c), F.lit(""))) != F.lit("")


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces at both ends (tabs stay) and turn '' into NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def nan_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: Column | str, dtype: T.DataType) -> Column:
    """NULL, or NaN for floating columns; '' and empty arrays are present."""
    c = _col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def lookup(c: Column | str, mapping: Mapping[str, object], default: object, dtype: T.DataType) -> Column:
    """Constant lookup table as one CASE expression; NULL and unknown keys take the default."""
    c = _col(c)
    branches = list(mapping.items())
    first_key, first_value = branches[0]
    expr = F.when(c == F.lit(first_key), F.lit(first_value).cast(dtype))
    expr = reduce(lambda acc, kv: acc.when(c == F.lit(kv[0]), F.lit(kv[1]).cast(dtype)), branches[1:], expr)
    return expr.otherwise(F.lit(default).cast(dtype))


def shift_hours(ts: Column | str, hours: Column) -> Column:
    """Add a whole number of hours to a wall-clock timestamp."""
    return _col(ts) + F.make_dt_interval(F.lit(0), hours, F.lit(0), F.lit(0))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Exact microseconds from start to end (NTZ-safe)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def minutes_from_micros(us: Column | str) -> Column:
    return _col(us).cast(T.DoubleType()) / F.lit(float(MICROS_PER_MINUTE))


def utc_text_to_timestamp(c: Column | str) -> Column:
    """Export timestamp text to TIMESTAMP_NTZ; anything else becomes NULL."""
    c = _col(c)
    body = F.regexp_replace(c, r" UTC$", "")
    return F.when(c.rlike(_UTC_TEXT), body.try_cast(T.TimestampNTZType()))


def exact_decimal(c: Column | str) -> Column:
    """A measure as a wide decimal, so that sums and averages are exact before rounding."""
    return _col(c).cast(EXACT_DECIMAL)


def round2(c: Column | str) -> Column:
    """Round half away from zero to 2 places and hand the value out as a double."""
    return F.round(_col(c), 2).cast(T.DoubleType())


def sum_round2(c: Column | str) -> Column:
    return round2(F.sum(_col(c)))


def avg_round2(c: Column | str) -> Column:
    """Average of the non-NULL values computed exactly in decimal, then rounded; NULL over none."""
    c = _col(c)
    n = F.count(c)
    return F.when(n > 0, round2(F.sum(exact_decimal(c)) / n))


def ratio_round2(num: Column, den: Column) -> Column:
    """num / den rounded once, half away from zero, to 2 places; NULL when den is NULL or 0.

    Decimal division keeps few places, so the quotient is taken in whole hundredths instead.
    """
    top, bottom = F.abs(num).cast("decimal(35,9)") * 200, F.abs(den).cast("decimal(35,9)")
    hundredths = F.call_function("div", top + bottom, bottom * 2)
    return F.when(den.isNotNull() & (den != 0), F.signum(num) * F.signum(den) * hundredths / 100)
