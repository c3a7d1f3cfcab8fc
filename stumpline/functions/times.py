"""Date parsing and timestamp helpers. Timestamps use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    regexp_replace,
    substring,
    substring_index,
    timestamp_add,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

from stumpline.functions import ColumnOrName
from stumpline.functions.text import fully_matches

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

# 1-based position of the year in dd-MM-yyyy.
YEAR_POSITION = 7
YEAR_LENGTH = 4

_DAY_FIRST = r"\A([0-9]{2})([-/])([0-9]{2})\2([0-9]{4})\z"
_YEAR_FIRST = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; return null if invalid."""
    return when(fully_matches(text, _YEAR_FIRST), text.try_cast("date"))


def parse_day(text: ColumnOrName) -> Column:
    """Parse a ``dd-MM-yyyy``, ``dd/MM/yyyy`` or ``yyyy-MM-dd`` date; return null if invalid."""
    return parse_iso_date(regexp_replace(text, _DAY_FIRST, "$4-$3-$1"))


def year_substring(
    text: ColumnOrName, pos: int = YEAR_POSITION, length: int = YEAR_LENGTH
) -> Column:
    """Extract the year substring from a ``dd-MM-yyyy`` string without validating it."""
    return substring(text, pos, length)


def is_year(text: ColumnOrName) -> Column:
    """Return whether the string is exactly four ASCII digits."""
    return fully_matches(text, "[0-9]{4}")


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor(unix_seconds(timestamp) / SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def iso_instant(timestamp: ColumnOrName) -> Column:
    """Format as ISO 8601, e.g. ``2021-03-04T05:06:07.120000+00:00``, omitting a zero fraction."""
    micros = unix_micros(timestamp)
    utc_ntz = timestamp_add(
        "MICROSECOND", micros, lit("1970-01-01").cast("timestamp_ntz")
    )
    iso_seconds = translate(substring_index(utc_ntz.cast("string"), ".", 1), " ", "T")
    fraction = pmod(micros, lit(MICROS_PER_SECOND))
    fraction_digits = when(fraction != 0, lpad(fraction.cast("string"), 6, "0"))
    return concat(
        iso_seconds, coalesce(concat(lit("."), fraction_digits), lit("")), lit("+00:00")
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND
