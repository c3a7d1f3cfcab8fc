"""Integer bitsets, stored as one 64-bit word per row.

Each integer maps to a row (``word``) and one bit of that row's ``bits``. Ball numbers and record
ids are mostly consecutive, so a bitset is much smaller than a list, and duplicates are removed
before any shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    getbit,
    length,
    lit,
    pmod,
    shiftright,
    substring_index,
    zeroifnull,
)

from stumpline.functions import ColumnOrName

WORD_SIZE = 64


def word_index(value: ColumnOrName) -> Column:
    """Return the index of the word that contains the value."""
    return shiftright(value, WORD_SIZE.bit_length() - 1)


def bitset_agg(value: ColumnOrName) -> Column:
    """Aggregate values that share a word index into a bitmask, ignoring nulls."""
    return bit_or(
        call_function("shiftleft", lit(1).cast("bigint"), _bit_position(value))
    )


def has(bits: ColumnOrName, value: ColumnOrName) -> Column:
    """Return whether the value's bit is set in its word."""
    return getbit(bits, _bit_position(value)) == 1


def count_difference(bits: str, other_bits: str) -> Column:
    """Count the bits set in ``bits`` but not in ``other_bits``, which counts as empty if null."""
    return bit_count(col(bits).bitwiseAND(bitwise_not(zeroifnull(other_bits))))


def first_unset_bit(bits: ColumnOrName) -> Column:
    """Return the 0-based index of the lowest unset bit, or ``WORD_SIZE`` if all bits are set."""
    return length(substring_index(F.bin(bits), "0", -1))


def _bit_position(value: ColumnOrName) -> Column:
    return pmod(value, lit(WORD_SIZE)).cast("int")
