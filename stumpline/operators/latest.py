"""Deduplicate records and select the latest version of corrected ones."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, floor, isnotnull

from stumpline.operators.ranking import top_n_per_group
from stumpline.operators.skew import apply_per_key

RECORDS_PER_BLOCK = 1024


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when all of the columns are non-null."""
    return reduce(and_, map(isnotnull, columns))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_col: str = "record_id"
) -> DataFrame:
    """Return one row per key with the highest ``version_col``, dropping rows with any null key."""
    valid_df = df.dropna(subset=list(keys))
    return top_n_per_group(valid_df, keys, [desc(version_col)], 1, out="_recency").drop(
        "_recency"
    )


def deduplicate_records(df: DataFrame, condition: Column | str = "true") -> DataFrame:
    """Filter by ``condition`` and keep one row per ``record_id``.

    Rows that share an id are exact duplicates, so any one can be kept. Records are shuffled in
    blocks of consecutive ids, which co-locates related rows for storage. The filter is applied
    before the shuffle.
    """

    def deduplicate(records: DataFrame, _: bool) -> DataFrame:
        return latest_per_key(records.filter(condition), ["_block", "record_id"])

    blocks = df.withColumn("_block", floor(col("record_id") / RECORDS_PER_BLOCK))
    return apply_per_key(blocks, "_block", deduplicate).drop("_block")
