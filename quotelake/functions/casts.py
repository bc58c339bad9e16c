"""Lenient casts: bad input becomes NULL, never an error, with ANSI mode on or off."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number as text: optional sign, digits with optional fraction, optional
# exponent, optional surrounding white space.
NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# The same without an exponent, where the integer part can be cut out as text.
PLAIN_NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"
# A year-month-day date with a four-digit year and one- or two-digit month and day.
DAY_TEXT = r"^\d{4}-\d{1,2}-\d{1,2}\z"

MS_PER_DAY = 86_400_000
EPOCH_NTZ = datetime.datetime(1970, 1, 1)


def number_from_text(text: Column) -> Column:
    """DOUBLE from decimal-number text (nearest double, so integers above 2^53 round);
    NULL for other text such as ``n/a``, ``true`` or JSON objects."""
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast(T.DoubleType()))


def epoch_ms_from_text(text: Column) -> Column:
    """BIGINT epoch milliseconds from number text, truncating any fraction toward zero.

    Plain decimals are cut at the point as text, so no rounding can carry into the
    integer part; exponent forms go through DECIMAL. Overflow and other text give NULL.
    """
    bare = F.regexp_replace(text, r"^\s+|\s+$", "")
    integer_part = F.regexp_extract(bare, r"^([+-]?\d*)", 1)
    plain = F.when(integer_part.rlike(r"^[+-]?$"), F.lit(0).cast("bigint")).otherwise(
        integer_part.try_cast(T.LongType()))
    scientific = bare.try_cast(T.DecimalType(38, 10)).try_cast(T.LongType())
    return (
        F.when(text.rlike(PLAIN_NUMBER_TEXT), plain)
        .when(text.rlike(NUMBER_TEXT), scientific)
    )


def day_from_text(text: Column) -> Column:
    """DATE from ``YYYY-M-D`` text; impossible dates and other text give NULL."""
    return F.when(text.rlike(DAY_TEXT), text.try_cast(T.DateType()))


def epoch_millis(instant: Column, is_ntz: bool = False) -> Column:
    """Whole milliseconds since 1970-01-01 UTC, rounding toward negative infinity.

    TIMESTAMP values carry their instant, so ``unix_millis`` is exact. TIMESTAMP_NTZ
    values are read as UTC wall-clock time, independent of the session time zone.
    """
    if is_ntz:
        return F.timestamp_diff("MILLISECOND", F.lit(EPOCH_NTZ), instant)
    return F.unix_millis(instant)


def utc_date_from_millis(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session time zone; NULL
    outside the years 1 to 9999, as for nanoseconds taken for milliseconds."""
    days = F.floor(ms / F.lit(MS_PER_DAY))
    return F.date_from_unix_date(F.when(days.between(-719_162, 2_932_896), days).cast("int"))
