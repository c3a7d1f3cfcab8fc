"""String cleaning. Trimming removes only leading and trailing U+0020, not other whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    substr,
    substring,
    upper,
)

from stumpline.functions import ColumnOrName

# SQL templates for cleaning column {0}. Using SQL lets a wide table be planned in a single call.
TRIM_SQL = "trim({0})"
EMPTY_AS_NULL_SQL = "CASE WHEN {0} != '' THEN {0} END"
MISSING_AS_NULL_SQL = "CASE WHEN trim({0}) NOT IN ('', 'NA') THEN trim({0}) END"


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, allowing for dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Reference a column by its literal name."""
    return col(quote_identifier(name))


def known_text(name: str) -> Column:
    """Trim a string column and convert missing-value markers (empty or ``NA``) to null."""
    return expr(MISSING_AS_NULL_SQL.format(quote_identifier(name)))


def normalize_text(column: ColumnOrName) -> Column:
    """Uppercase a string and remove all whitespace, for comparing manually entered values."""
    return upper(regexp_replace(column, r"[\s\p{Z}]+", ""))


def capitalised(column: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return concat(upper(substring(column, 1, 1)), lower(substr(column, lit(2))))


def fully_matches(column: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``^...$``, rejects a trailing newline."""
    return regexp_like(column, lit(rf"\A(?:{pattern})\z"))
