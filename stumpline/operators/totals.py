"""Add group totals to every row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    map_from_entries,
    struct,
    try_element_at,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from stumpline.functions import bitsets
from stumpline.functions.text import column_named
from stumpline.operators.cleaning import get_string_columns
from stumpline.operators.joins import lookup

_BLOCK = "_total_block"
_COMPRESSION_SUFFIXES = (".gz", ".bz2", ".deflate", ".lz4", ".snappy", ".zst", ".zstd")


def with_group_total(
    df: DataFrame, keys: Sequence[str], value_col: str, out: str
) -> DataFrame:
    """Add each group's sum of ``value_col`` to all of its rows, as the last column ``out``.

    Null keys form groups, null values are ignored, and an all-null group sums to null. Strings are
    summed as doubles, skipping non-numeric values.

    A window would send a whole group to one task, and rows with missing keys can make one group
    huge. The sums are therefore aggregated from just these columns and joined back, which lets
    Spark broadcast them or split a skewed partition.
    """
    amount = column_named(value_col)
    key_cols = [column_named(key) for key in keys]
    if value_col in get_string_columns(df):
        amount = amount.try_cast("double")
    df = df.drop(out)
    totals = df.groupBy(*key_cols).agg(F.sum(amount).alias(out))
    if keys and isinstance(totals.schema[len(keys) - 1].dataType, IntegralType):
        return _join_totals_in_blocks(df, totals, keys, out)
    return lookup(df, totals, keys)


def _join_totals_in_blocks(
    df: DataFrame, totals: DataFrame, keys: Sequence[str], out: str
) -> DataFrame:
    """Join the totals as one map per block of up to 64 consecutive values of the last key.

    Adjacent groups, such as the overs of an innings, hold similar data. Co-locating their rows
    improves compression in both the shuffle and the output files.
    """
    *leading_keys, last_key = map(column_named, keys)
    # A null key gets its own block, so it cannot collide with 0 in the map.
    block = bitsets.word_index(last_key)
    map_key = zeroifnull(last_key)
    totals_map = map_from_entries(collect_list(struct(map_key, column_named(out))))
    block_totals = totals.groupBy(*leading_keys, block.alias(_BLOCK)).agg(
        totals_map.alias(out)
    )
    if any(file.endswith(_COMPRESSION_SUFFIXES) for file in df.inputFiles()):
        # Spark estimates from compressed file size and would far exceed its broadcast threshold.
        block_totals = block_totals.hint("shuffle_hash")
    joined = lookup(df.withColumn(_BLOCK, block), block_totals, [*keys[:-1], _BLOCK])
    return joined.withColumn(out, try_element_at(column_named(out), map_key)).drop(
        _BLOCK
    )
