"""Reconcile a serving table with its input row by row, since row counts can hide differences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit, when, xxhash64

from stumpline.functions.text import column_named


def verify_load(
    cleaned_df: DataFrame, stored_df: DataFrame, id_cols: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Return rows, identified by ``id_cols``, whose counts differ between the input and the table.

    ``finding`` is ``missing`` or ``surplus``; a modified row produces one of each. Columns that
    exist only in the stored table are ignored. Only ID columns and row hashes are shuffled.
    """
    columns = [column_named(name) for name in cleaned_df.columns]
    # Spark's hashes skip nulls, so add null flags to detect values shifted to an adjacent column.
    row_hash = xxhash64(*columns, *map(isnull, columns)).alias("digest")
    expected_df, actual_df = (
        df.to(cleaned_df.schema.toNullable()).select(
            *id_cols, row_hash, lit(is_stored).alias("is_stored")
        )
        for df, is_stored in ((cleaned_df, False), (stored_df, True))
    )
    count_diff = col("stored_rows") - col("expected_rows")
    return (
        expected_df.union(actual_df)
        .groupBy(*id_cols, "digest")
        .agg(
            count_if(~col("is_stored")).alias("expected_rows"),
            count_if("is_stored").alias("stored_rows"),
        )
        .filter(count_diff != 0)
        .withColumn("finding", when(count_diff > 0, "surplus").otherwise("missing"))
        .drop("digest")
    )
