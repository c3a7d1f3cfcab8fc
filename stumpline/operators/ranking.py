"""Top-N selection and ranking within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, lit, row_number

from stumpline.operators.joins import lookup
from stumpline.sources.workspace import checkpoint_df


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    with_ties: bool = False,
    out: str = "position",
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``out``.

    Spark applies the limit in every task before the shuffle, so only each task's top rows are
    shuffled, even for a hot key.
    """
    rank = F.rank() if with_ties else row_number()
    ranked = df.withColumn(out, rank.over(Window.partitionBy(*keys).orderBy(*order_by)))
    return ranked.filter(col(out) <= n)


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    descending: bool,
    out: str = "position",
) -> DataFrame:
    """Rank every row as 1 plus the number of rows in its group with a better ``score_col``.

    Only the counts per distinct score are sorted, never the input rows. This suits scores that are
    counts, since n events can produce at most about sqrt(2n) distinct ones.
    """
    df = checkpoint_df(df)
    better_scores_window = (
        Window.partitionBy(*keys)
        .orderBy(desc(score_col) if descending else asc(score_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    score_counts = df.groupBy(*keys, score_col).count()
    rank = coalesce(F.sum("count").over(better_scores_window), lit(0)) + 1
    return lookup(
        df, score_counts.select(*keys, score_col, rank.alias(out)), [*keys, score_col]
    )
