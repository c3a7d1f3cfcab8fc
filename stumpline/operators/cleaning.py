"""Cleaning steps for ``DataFrame.transform``. All of them preserve the row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when
from pyspark.sql.types import StringType

from stumpline.functions.numbers import lenient_int
from stumpline.functions.text import TRIM_SQL, column_named, quote_identifier
from stumpline.functions.times import YEAR_LENGTH, YEAR_POSITION, year_substring


def get_string_columns(rows: DataFrame) -> list[str]:
    """Return the names of the top-level string columns."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]


def map_string_columns(rows: DataFrame, sql_template: str) -> DataFrame:
    """Apply a SQL expression to every string column, with ``{0}`` as the column placeholder."""
    exprs = {
        name: f"{sql_template} AS {{0}}".format(quote_identifier(name))
        for name in get_string_columns(rows)
    }
    return rows.selectExpr(
        *(exprs.get(name, quote_identifier(name)) for name in rows.columns)
    )


def trim_strings(rows: DataFrame) -> DataFrame:
    """Trim spaces from every string column. Space-only values become empty strings, not null."""
    return map_string_columns(rows, TRIM_SQL)


def year_from_text(
    rows: DataFrame,
    col: str = "date",
    out: str = "season",
    pos: int = YEAR_POSITION,
    length: int = YEAR_LENGTH,
) -> DataFrame:
    """Extract the year from a ``dd-MM-yyyy`` string by position, without validation."""
    return rows.withColumn(
        out, year_substring(column_named(col).cast("string"), pos, length)
    )


def flag_equals(
    rows: DataFrame,
    col: str = "method",
    value: str = "D/L",
    label: str = "rain",
    out: str = "rained",
) -> DataFrame:
    """Set ``out`` to ``label`` where ``col`` equals ``value`` exactly, and to null otherwise."""
    return rows.withColumn(out, when(column_named(col).cast("string") == value, label))


def cast_int_lenient(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cast string or numeric columns to int, truncating fractions. Invalid values become null."""
    string_cols = set(get_string_columns(rows))

    def cast_to_int(name: str) -> Column:
        column = column_named(name)
        return lenient_int(column) if name in string_cols else column.try_cast("int")

    return rows.withColumns({name: cast_to_int(name) for name in cols})
