"""Recompute a ball table's over totals from its retained records."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, zeroifnull

from stumpline.operators.skew import HOT_KEY_ROWS, KeyedJob, split_hot_keys
from stumpline.plans.loading.feeds import with_over_totals
from stumpline.sources.schemas import OVER_KEY

# The match ID with nulls replaced by 0, since records without a match ID are also retained.
_MATCH_COL = "_match"
_BLOCK_COL = "_match_block"


def retotalled(records: DataFrame, choose: KeyedJob, block_width: int = 1) -> DataFrame:
    """Filter records with ``choose`` and recompute ``runs_per_over`` from the remaining rows.

    The previous total is kept as ``old_runs_per_over``. ``choose`` and the aggregation share one
    shuffle, which co-locates blocks of ``block_width`` consecutive matches. Hot keys are processed
    separately.
    """
    match_key = zeroifnull("match_id")
    extra_columns = {
        _MATCH_COL: match_key,
        _BLOCK_COL: match_key if block_width == 1 else floor(match_key / block_width),
        "old_runs_per_over": col("runs_per_over"),
    }
    regular_df, hot_df = split_hot_keys(
        records.withColumns(extra_columns), _MATCH_COL, HOT_KEY_ROWS
    )
    selected_df = choose(regular_df.repartition(_BLOCK_COL), False)
    result_df = selected_df.withColumn(
        "runs_per_over", F.sum("total_runs").over(per_over_window())
    )
    if hot_df is not None:
        result_df = result_df.unionByName(with_over_totals(choose(hot_df, True)))
    return result_df.drop(_MATCH_COL, _BLOCK_COL)


def per_over_window(*columns: str) -> WindowSpec:
    """Return a window partitioned by over and ``columns`` that adds no shuffle in ``choose``."""
    return Window.partitionBy(_MATCH_COL, _BLOCK_COL, *OVER_KEY, *columns)
