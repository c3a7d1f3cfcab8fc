"""Schema evolution for string-typed landing tables: new header columns are added on append.

Column names are stored URL-encoded because Spark cannot distinguish names that differ only in
case. The lineage columns ``#file_id`` and ``#line_no`` identify each row's source.
"""

from functools import partial, reduce
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    nullif,
    struct,
    transform,
    translate,
    trim,
)

from stumpline.functions.csv_text import split_outside_quotes, without_outer_quotes
from stumpline.functions.text import column_named
from stumpline.plans.landing.parsing import explode_data_lines, with_header
from stumpline.plans.loading.feeds import FEEDS
from stumpline.session import run_concurrently
from stumpline.sources.datasets import create_local_df
from stumpline.sources.warehouse import Warehouse

COLUMN_LOG_TABLE = "landed_columns"
MAX_COLUMNS = 5000

_COLUMN_LOG_SCHEMA = (
    "entity string, batch string, column_name string, files bigint, is_added boolean"
)
_LINEAGE_COLUMNS = {"file_id": "#file_id", "line_no": "#line_no"}


def append_landed_files(files: DataFrame, warehouse: Warehouse, batch: str) -> None:
    """Append all data lines to ``landed_<entity>``, matching columns by name. Idempotent per batch.

    Header names are unquoted, trimmed and lowercased (ASCII only). Empty and missing cells become
    null. Existing rows are not rewritten and read as null for new columns. ``landed_columns`` logs
    the columns in each batch and which of them were new.
    """
    append_tasks = (
        partial(_append_entity, files, warehouse, entity, batch) for entity in FEEDS
    )
    run_concurrently(warehouse.spark, *append_tasks)


def column_usage(warehouse: Warehouse) -> DataFrame:
    """Count the source files, non-null rows and null rows for each entity and column."""
    grouped_log = (
        warehouse.journal(COLUMN_LOG_TABLE).read().groupBy("entity", "column_name")
    )
    row_counts = reduce(
        DataFrame.union, (_count_non_null_values(warehouse, entity) for entity in FEEDS)
    )
    return grouped_log.agg(F.sum("files").alias("files")).join(
        row_counts, ["entity", "column_name"]
    )


def _append_entity(
    files: DataFrame, warehouse: Warehouse, entity: str, batch: str
) -> None:
    normalized_names = transform(
        split_outside_quotes(col("header")),
        lambda cell: trim(translate(cell, ascii_uppercase + '"', ascii_lowercase)),
    )
    entity_files = with_header(files.filter(col("entity") == entity))
    files_with_header = entity_files.select(
        "file_id", "content", normalized_names.alias("names")
    )
    header_names = files_with_header.select(
        explode(array_distinct(array_remove("names", ""))).alias("name")
    )
    file_counts = dict(
        header_names.groupBy("name").count().orderBy("name").take(MAX_COLUMNS + 1)
    )
    if len(file_counts) > MAX_COLUMNS:
        raise ValueError(f"The {entity} files name more than {MAX_COLUMNS} columns")

    encoded_names = {name: quote(name, safe=" ") for name in file_counts}
    cells = transform(split_outside_quotes(col("line")), without_outer_quotes)
    column_exprs = {
        column: nullif(
            get("cells", array_position("names", name).cast("int") - 1), lit("")
        )
        for name, column in encoded_names.items()
    }
    lines = explode_data_lines(files_with_header).withColumn("cells", cells)
    rows = lines.select(
        *(col(name).alias(column) for name, column in _LINEAGE_COLUMNS.items()),
        *(expr.alias(column) for column, expr in column_exprs.items()),
    )
    table = warehouse.table(f"landed_{entity}")
    table.append(rows, batch, may_add=column_exprs)

    previous_version = table.version(table.made_by(batch).number - 1)
    existing_cols = {
        column["name"] for column in previous_version.schema.get("fields", [])
    }
    log_entries = [
        (
            entity,
            batch,
            name,
            file_counts[name],
            encoded_names[name] not in existing_cols,
        )
        for name in file_counts
    ]
    column_log = create_local_df(
        warehouse.spark, log_entries, _COLUMN_LOG_SCHEMA
    ).coalesce(1)
    warehouse.journal(COLUMN_LOG_TABLE).append(column_log, f"{batch}~{entity}")


def _count_non_null_values(warehouse: Warehouse, entity: str) -> DataFrame:
    df = warehouse.read(f"landed_{entity}")
    counts = (
        struct(
            lit(None if column in _LINEAGE_COLUMNS.values() else unquote(column)).alias(
                "column_name"
            ),
            count(column_named(column)).alias("filled_rows"),
            count_if(column_named(column).isNull()).alias("null_rows"),
        )
        for column in df.columns
    )
    summary = df.agg(array(*counts).alias("counts"))
    return summary.select(lit(entity).alias("entity"), inline("counts"))
