"""Column-level profiling. Each report scans the table once, regardless of the number of columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline,
    left,
    length,
    lit,
    right,
    struct,
    trim,
    when,
)

from stumpline.functions.numbers import lenient_int, total
from stumpline.functions.text import column_named, known_text
from stumpline.operators.cleaning import get_string_columns
from stumpline.sources.datasets import create_local_df

CAST_OUTCOMES = ("missing", "lost", "truncated", "kept")

# Whitespace characters that look like padding but are not removed by trim.
STRAY_WHITESPACE = ("\t", "\N{NO-BREAK SPACE}")


def cast_loss_report(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Count the lenient int cast's outcomes (missing, lost, truncated, kept) per string column."""
    outcomes_df = df.select(*(_cast_outcome(name).alias(name) for name in columns))
    outcome_counts = (
        struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            *(
                count_if(column_named(name) == outcome).alias(outcome)
                for outcome in CAST_OUTCOMES
            ),
        )
        for name in columns
    )
    return outcomes_df.agg(array(*outcome_counts).alias("tallies")).select(
        inline("tallies")
    )


def profile_text_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Profile string columns for missing values, padding, stray whitespace, cardinality and length.

    Value counts are aggregated first, so each distinct value is checked only once.
    """
    string_columns = get_string_columns(df)
    value, trimmed = col("value"), trim("value")
    first_char = left(trimmed, lit(1))
    last_char = right(trimmed, lit(1))
    metrics = {
        "total_rows": lit(True),
        "null_rows": value.isNull(),
        "blank_rows": trimmed == "",
        "na_rows": trimmed == "NA",
        "padded_rows": trimmed != value,
        "stray_rows": first_char.isin(*STRAY_WHITESPACE)
        | last_char.isin(*STRAY_WHITESPACE),
    }
    counts_df = df.unpivot(
        [], [*map(column_named, string_columns)], "column_name", "value"
    )
    counts_df = counts_df.groupBy("column_name", "value").count()
    # Add zero counts so that every column appears in the profile even if the table is empty.
    zero_counts_df = create_local_df(
        df.sparkSession, [(name, None, 0) for name in string_columns], counts_df.schema
    )
    return (
        counts_df.unionByName(zero_counts_df)
        .groupBy(lit(table_name).alias("table_name"), "column_name")
        .agg(
            *(
                total(when(condition, col("count"))).alias(name)
                for name, condition in metrics.items()
            ),
            count_distinct(trimmed).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
        )
    )


def _cast_outcome(column_name: str) -> Column:
    raw_value = column_named(column_name)
    return (
        when(known_text(column_name).isNull(), "missing")
        .when(lenient_int(raw_value).isNull(), "lost")
        .when(raw_value.rlike(r"\.0*+[1-9]"), "truncated")
        .otherwise("kept")
    )
