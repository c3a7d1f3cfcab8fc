"""Joins for fact tables whose join keys may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    unix_seconds,
    when,
    xxhash64,
)

from stumpline.functions import bitsets
from stumpline.functions.text import column_named

# Time bin sizes for interval joins: about an hour, three days, half a year and unbounded.
SLOT_SECONDS = (2**12, 2**18, 2**24, 2**45)

# With ten million keys, a Bloom filter of this size still rejects six in seven non-matching rows.
SIEVE_BITS = 2**26


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of ``table`` to ``rows`` with a null-safe join on ``keys``.

    Spark broadcasts ``table`` if it is small enough. Otherwise adaptive query execution splits
    skewed partitions, but only when both sides come directly from a shuffle, which a table just
    grouped by the same keys would not. Null-safe equality hashes differently from grouping, so
    this join always gets its own shuffles and stays eligible for skew join optimisation.
    """
    aliases = {key: f"_lookup_key_{position}" for position, key in enumerate(keys)}
    conditions = [
        column_named(key).eqNullSafe(column_named(aliases[key])) for key in keys
    ]
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose keys are not in ``keys_df``, without shuffling them. Null keys match.

    This saves an exact join from shuffling wide rows only to discard them. The keys are hashed
    into a broadcast single-hash Bloom filter, capped at ``SIEVE_BITS`` regardless of key count.
    """
    key_cols = [column_named(key) for key in keys]
    if rows.select(key_cols).dtypes != keys_df.select(key_cols).dtypes:
        # Equal values of different types hash differently.
        return rows
    bit_index = pmod(xxhash64(*key_cols), lit(SIEVE_BITS))
    word_index = bitsets.word_index(bit_index)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bitsets.bitset_agg(bit_index).alias("_bits")
    )
    might_match = (word_index == col("_word")) & bitsets.has("_bits", bit_index)
    return rows.join(broadcast(bloom_filter), might_match, "left_semi")


def interval_join(
    intervals: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    time_col: str,
) -> DataFrame:
    """Join each interval to the events with the same key from ``start`` to ``end``, inclusive.

    A plain join would compare every interval with every event of the same key. This binned range
    join gives each interval the smallest bin size that covers its duration, so it overlaps at most
    two bins and is compared only with their events. Each event is replicated once per bin size.
    """
    duration = unix_seconds(end) - unix_seconds(start)
    bin_size = coalesce(*(when(duration <= size, size) for size in SLOT_SECONDS))
    all_bin_sizes = array(*(lit(size).cast("bigint") for size in SLOT_SECONDS))

    def to_bin(timestamp_col: str) -> Column:
        return floor(unix_seconds(timestamp_col) / col("_length"))

    overlapping_bins = explode(array_distinct(array(to_bin(start), to_bin(end))))
    intervals = intervals.withColumn("_length", bin_size).withColumn(
        "_slot", overlapping_bins
    )
    events = events.withColumn("_length", explode(all_bin_sizes)).withColumn(
        "_slot", to_bin(time_col)
    )
    return (
        intervals.join(events, [*keys, "_length", "_slot"])
        .filter(col(time_col).between(col(start), col(end)))
        .drop("_length", "_slot")
    )
