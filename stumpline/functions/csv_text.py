"""Column expressions for parsing CSV text into lines and fields.

Spark's CSV reader requires the same column order in all files and doesn't expose line numbers or
field counts. Manually created files vary in layout, so they are parsed with these expressions.
The regexes use possessive quantifiers to keep matching time linear in the input length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

from stumpline.functions import ColumnOrName

_LINE_END = r"\r?\n"
_FIRST_NON_BLANK_LINE = rf"\A(?: *+{_LINE_END})*+(?! *+\z)((?:[^\r\n]++|\r(?!\n))*+)"
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_COMMA_AND_CELL = rf',((?:"{_QUOTED_TEXT})?[^,]*+)'
_COMMA_AND_BALANCED_CELL = r',((?:"[^"]*+"?|[^",]++)*+)'


def split_lines(content: ColumnOrName) -> Column:
    """Split text into lines on LF or CRLF."""
    return split(content, _LINE_END)


def is_non_blank(line: ColumnOrName) -> Column:
    """Return whether the line contains any character other than a space."""
    return trim(line) != ""


def first_text_line(content: ColumnOrName) -> Column:
    """Return the first non-blank line, or an empty string, without scanning the remaining text."""
    return regexp_extract(content, _FIRST_NON_BLANK_LINE, 1)


def split_cells(line: Column) -> Column:
    """Split a line into fields and unquote them.

    Inside a quoted field, commas are literal and a doubled quote is an escaped quote. An
    unterminated quoted field extends to the end of the line.
    """
    fields = regexp_extract_all(concat(lit(","), line), lit(_COMMA_AND_CELL), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def split_outside_quotes(line: Column) -> Column:
    """Split a line on commas preceded by an even number of quotes, preserving the quotes."""
    return regexp_extract_all(concat(lit(","), line), lit(_COMMA_AND_BALANCED_CELL), 1)


def without_outer_quotes(cell: Column) -> Column:
    """Unquote a well-formed quoted field and return any other field unchanged."""
    return when(cell.rlike(rf'\A"{_QUOTED_TEXT}"\z'), _unquote(cell)).otherwise(cell)


def count_cells(line: ColumnOrName) -> Column:
    """Count a line's fields, treating commas preceded by an even number of quotes as delimiters."""
    return length(regexp_replace(line, r'"[^"]*+"?|[^",]++', "")) + 1


def has_open_quote(line: ColumnOrName) -> Column:
    """Return whether the line has an odd number of double quotes."""
    return regexp_count(line, lit('"')) % 2 == 1


def _unquote(cell: Column) -> Column:
    inner = regexp_extract(cell, rf'\A"({_QUOTED_TEXT})', 1)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )
