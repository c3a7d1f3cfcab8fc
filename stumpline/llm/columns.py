"""Column expressions shared by the corpus operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, regexp_count, transform

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def word_count() -> Column:
    """Count the words in the ``text`` column."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Inside an array function, Spark would otherwise re-evaluate it for every element.
    """
    return transform(array(value), body)[0]


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once and add its fields as columns, replacing any of the same name."""
    temp_col = temp_column_name()
    return flatten_struct(df.withColumn(temp_col, struct), temp_col)


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Flatten a struct column into top-level columns, replacing any of the same name."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )
