"""Scalar column functions: flags, numbers in text, money, times.

All are built from Spark's own expressions so they stay in whole-stage code
generation; none needs a Python worker.  Time helpers compute UTC values
from epoch microseconds, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payload and file times: yyyy-MM-dd HH:mm:ss with an optional 1-6 digit fraction.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
# Plain decimal numbers as they appear in the catalog file, such as 5.49 or -2.
DECIMAL_TEXT_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# Plain integers, such as 90 or -3.
INT_TEXT_PATTERN = r"^[+-]?\d+$"

# White space that may surround a number in the catalog file.
WHITE_SPACE = " \t\r\n\f\x0b"

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_time_text(col: Column | str) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` text as a UTC timestamp.

    Anything else, impossible dates included, gives null.  The text is read
    with an explicit UTC suffix, so the session time zone does not matter.
    """
    text = _c(col)
    return F.when(text.rlike(TIME_TEXT_PATTERN),
                  F.concat(text, F.lit("Z")).try_cast("timestamp"))


def format_time(col: Column | str) -> Column:
    """Write a timestamp as UTC text with always six fraction digits."""
    # A time without zone, so that no hour is skipped or repeated where the session's clocks change.
    wall = F.timestamp_add("MICROSECOND", F.unix_micros(_c(col)), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    fraction = F.lpad(F.pmod(F.unix_micros(_c(col)), F.lit(1_000_000)).cast("string"), 6, "0")
    return F.concat(F.substring(wall.cast("string"), 1, 19), F.lit("."), fraction)


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_c(col)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(col: Column | str) -> Column:
    """The UTC hour of day, 0 to 23, of a timestamp."""
    return F.floor(F.pmod(F.unix_micros(_c(col)), F.lit(MICROS_PER_DAY))
                   / F.lit(MICROS_PER_HOUR)).cast("int")


def epoch_minutes(col: Column | str) -> Column:
    """Whole minutes since 1970-01-01 00:00 UTC (floor, also before 1970)."""
    return F.floor(F.unix_micros(_c(col)) / F.lit(MICROS_PER_MINUTE)).cast("bigint")


def time_block(col: Column | str, block_seconds: int) -> Column:
    """Index of the fixed-length, epoch-aligned time block holding a timestamp."""
    return F.floor(F.unix_micros(_c(col)) / F.lit(block_seconds * 1_000_000)).cast("bigint")


def parse_flag(col: Column | str) -> Column:
    """True only for the word ``true`` in any letter case; else false, never null.

    ``yes``, ``1`` and null are all false, unlike a boolean cast.
    """
    return F.lower(_c(col)).eqNullSafe(F.lit("true"))


def parse_decimal_text(col: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Read decimal text, ignoring surrounding white space; unreadable gives null."""
    text = F.trim(_c(col), F.lit(WHITE_SPACE))
    return F.when(text.rlike(DECIMAL_TEXT_PATTERN),
                  text.try_cast(f"decimal({precision},{scale})"))


def parse_int_text(col: Column | str, dtype: str = "bigint") -> Column:
    """Read integer text, ignoring surrounding white space; unreadable gives null."""
    text = F.trim(_c(col), F.lit(WHITE_SPACE))
    return F.when(text.rlike(INT_TEXT_PATTERN), text.try_cast(dtype))


def round_half_up(col: Column | str, scale: int = 2) -> Column:
    """Round an exact decimal half away from zero (``round`` on decimals does this)."""
    return F.round(_c(col), scale)


def exact_mean(total: Column | str, count: Column | str, scale: int = 6) -> Column:
    """An exact decimal mean, ``total / count`` rounded half up to ``scale`` digits."""
    quotient = _c(total).cast("decimal(38,12)") / _c(count).cast("decimal(20,0)")
    return F.when(_c(count) > 0, F.round(quotient, scale).cast(f"decimal(22,{scale})"))


def format_amount(col: Column | str) -> Column:
    """Money as text with comma thousands separators and two decimals (1,234.50)."""
    return F.format_number(_c(col), 2)


def format_count(col: Column | str) -> Column:
    """A count as text with comma thousands separators and no decimals (12,345)."""
    return F.format_number(_c(col), 0)


def parse_amount(col: Column | str) -> Column:
    """Read text written by :func:`format_amount` back as an exact decimal."""
    return F.regexp_replace(_c(col), ",", "").try_cast("decimal(38,2)")
