"""Parse files into lines and typed rows. Header data is kept on each line to avoid a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    inline,
    lit,
    nullif,
    struct,
    transform,
    trim,
)
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

from stumpline.functions.csv_text import (
    first_text_line,
    is_non_blank,
    split_cells,
    split_lines,
)
from stumpline.functions.numbers import parse_strict_bigint
from stumpline.operators.skew import ensure_parallelism


def with_header(files: DataFrame) -> DataFrame:
    """Add the first non-blank line as ``header``, dropping files that have none."""
    return files.withColumn("header", first_text_line("content")).filter(
        col("header") != ""
    )


def explode_data_lines(files: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per non-blank ``line`` after the header.

    ``line_no`` is the 1-based line number in the file, counting the header and blank lines.
    """
    numbered_lines = transform(
        split_lines("content"),
        lambda line, index: struct((index + 1).alias("line_no"), line.alias("line")),
    )
    non_blank_lines = F.filter(
        numbered_lines, lambda entry: is_non_blank(entry["line"])
    )
    data_lines = F.filter(non_blank_lines, lambda entry, index: index > 0)
    return ensure_parallelism(
        files.select("*", inline(data_lines)).drop("content"), "file_id", "line_no"
    )


def parse_landed_files(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse each data line into a row, matching ``schema`` fields to the file's header by name.

    Parsing is permissive: no line is rejected. Missing columns, missing or empty cells and failed
    casts produce null. Unknown columns and extra cells are dropped. Input columns other than
    ``content`` are passed through.
    """
    passthrough_cols = [name for name in files.columns if name != "content"]
    column_indices = array(
        *(array_position("names", name).cast("int") - 1 for name in schema.names)
    )
    files_with_indices = (
        with_header(files)
        .withColumn("names", split_cells(col("header")))
        .select(*passthrough_cols, "content", column_indices.alias("places"))
    )
    typed_cols = (
        _try_cast_cell(get("cells", col("places")[index]), field.dataType).alias(
            field.name
        )
        for index, field in enumerate(schema)
    )
    lines = explode_data_lines(files_with_indices).withColumn(
        "cells", split_cells(col("line"))
    )
    return lines.select(*passthrough_cols, "line_no", *typed_cols)


def _try_cast_cell(cell: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return nullif(cell, lit(""))
    if isinstance(data_type, IntegralType):
        return parse_strict_bigint(trim(cell)).try_cast(data_type)
    return cell.try_cast(data_type)
