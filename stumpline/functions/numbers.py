"""Numeric casts and arithmetic that never raise, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_like,
    regexp_replace,
    try_divide,
    try_multiply,
    when,
)

from stumpline.functions import ColumnOrName
from stumpline.functions.text import fully_matches

_PADDING = r"[\x00-\x20\x7f]*+"
# Captures the sign and the integer part. The lookahead rejects a lone sign and empty strings.
_PLAIN_DECIMAL = rf"\A{_PADDING}([+-]?)(?=[0-9.])([0-9]*+)(?:\.[0-9]*+)?{_PADDING}\z"


def lenient_int(column: ColumnOrName) -> Column:
    """Parse a string as an int, truncating plain decimals toward zero.

    ``" 12 "`` gives 12, ``"9.9"`` gives 9 and ``".5"`` gives 0. Anything else, such as ``"NA"``,
    ``"1e2"`` or a value that overflows 32 bits, gives null. This matches Spark's non-ANSI cast;
    ``try_cast`` alone would return null for every value with a fractional part.
    """
    integer_part = regexp_replace(column, _PLAIN_DECIMAL, r"$1\0$2")
    # A failed try_cast throws internally, which is slow, so skip it for non-numeric strings.
    return when(regexp_like(column, lit(_PLAIN_DECIMAL)), integer_part.try_cast("int"))


def parse_strict_bigint(column: Column) -> Column:
    """Parse unpadded, optionally signed digits as a bigint; return null for anything else."""
    return when(fully_matches(column, "[+-]?[0-9]+"), column.try_cast("bigint"))


def total(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null if the group has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def safe_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, per: int = 1
) -> Column:
    """Return ``per * numerator / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(try_multiply(numerator, lit(float(per))), denominator)
