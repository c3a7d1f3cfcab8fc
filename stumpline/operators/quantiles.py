"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stumpline.operators.ordered import sum_after, running_sum, with_running_aggregates


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Compute nearest-rank percentiles (0-100) per group, with one column per named percentile.

    Spark's built-in exact percentile holds all of a group's values in one task's memory. This
    uses a distributed cumulative count over the distinct values instead.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    cumulative_df = with_running_aggregates(
        value_counts,
        keys,
        [value_col],
        reached=running_sum("count"),
        beyond=sum_after("count"),
    )
    running_count = col("reached")
    group_size = col("reached") + col("beyond")
    return cumulative_df.groupBy(*keys).agg(
        *(
            F.min(
                when(running_count * 100 >= group_size * percentile, col(value_col))
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )
