"""Read and write delimited files with a header row.

Values are read as strings and then cast. Spark's parser would silently turn a padded number or
``4.0`` into null; this module parses them as numbers and reports values that can't be parsed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import array, col, inline, posexplode
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from stumpline.functions.cell_types import common_type, exported_cell_type
from stumpline.functions.text import column_named, quote_identifier

# RFC 4180: quoted fields may contain line breaks, and embedded quotes are doubled. Every file's
# header is validated.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",
}

# Holds a row's parse errors, or null if there are none; see :func:`extract_parse_errors`.
PARSE_ERRORS_COL = "_flaws"

# Number of rows that schema inference samples first to detect string columns.
PREVIEW_ROWS = 1000

_CORRUPT_RECORD_COL = "_broken_line"
_BLANK_OR_NA_PATTERN = r"\A *+(?:NA *+)?\z"
_STRIP_ZERO_FRACTION_SQL = (
    r"if(contains({0}, '.'), regexp_replace({0}, r'\.0*\s*$', ''), {0})"
)


def read_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    schema: StructType | None = None,
    keep_flaws: bool = False,
    **options: str,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header.

    The header determines the columns and their order. ``schema`` supplies their types by name,
    and unlisted columns are read as strings. Without a schema the types are inferred from all
    rows, which costs an extra scan. A file with a different header fails the read rather than
    populating the wrong columns. Empty values become null and padding is preserved.

    ``options`` are passed to Spark's reader. If no value contains a line break,
    ``multiLine="false"`` lets Spark split a large file across tasks.
    """
    options = {**CSV_DIALECT, "sep": sep, **options}
    raw_df = spark.read.options(**options).csv(path)
    column_types = {
        field.name: field.dataType for field in schema or infer_schema(raw_df)
    }
    read_schema = StructType(
        [
            StructField(name, column_types.get(name, StringType()))
            for name in raw_df.columns
        ]
    )
    parsed_df = read_csv_with_schema(spark.read, path, read_schema, options)
    return parsed_df if keep_flaws else parsed_df.drop(PARSE_ERRORS_COL)


def read_csv_with_schema(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: StructType,
    options: Mapping[str, str],
) -> DataFrame:
    """Read CSV files whose columns exactly match ``schema``, and add ``PARSE_ERRORS_COL``.

    No rows are dropped: values that fail to cast or are missing from a line become null.
    """
    string_schema = StructType(
        [
            StructField(name, StringType())
            for name in (*schema.names, _CORRUPT_RECORD_COL)
        ]
    )
    # With column pruning enabled, the parser wouldn't detect rows with the wrong number of fields.
    validation_options = {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL,
        "columnPruning": "false",
    }
    typed_fields = {
        f"_typed_{i}": field
        for i, field in enumerate(schema)
        if field.dataType != StringType()
    }
    # Use SQL expressions so that a wide table is planned in three calls. Keep them short: Spark
    # generates one method for them all, which the JVM won't JIT-compile if it exceeds 8,000 bytes.
    error_cols = {"NULL": _CORRUPT_RECORD_COL}
    cast_error_exprs = []
    for typed_col, field in typed_fields.items():
        raw_col = quote_identifier(field.name)
        cast_failed = f"{typed_col} IS NULL AND {raw_col} NOT RLIKE {_sql_string_literal(_BLANK_OR_NA_PATTERN)}"
        cast_error_exprs.append(
            f"if({cast_failed}, {raw_col}, NULL) AS {typed_col}_lost"
        )
        error_cols[_sql_string_literal(field.name)] = f"{typed_col}_lost"
    record_id_sql = "record_id" if "record_id" in schema.names else "string(NULL)"
    error_structs_sql = ", ".join(
        f"struct({name} AS column_name, {error_col} AS text)"
        for name, error_col in error_cols.items()
    )
    parse_errors_sql = f"struct(_file AS file, {record_id_sql} AS record_id, array({error_structs_sql}) AS lost)"
    output_exprs = {
        field.name: f"{typed_col} AS {quote_identifier(field.name)}"
        for typed_col, field in typed_fields.items()
    }
    return (
        reader.options(**{**CSV_DIALECT, **options, **validation_options})
        .csv(path, string_schema)
        .selectExpr(
            "*",
            "_metadata.file_path AS _file",
            *(
                f"{_build_cast_sql(field, options)} AS {typed_col}"
                for typed_col, field in typed_fields.items()
            ),
        )
        .selectExpr("*", *cast_error_exprs)
        .selectExpr(
            *(output_exprs.get(name, quote_identifier(name)) for name in schema.names),
            f"if(coalesce({', '.join(error_cols.values())}) IS NULL, NULL, {parse_errors_sql}) AS {PARSE_ERRORS_COL}",
        )
    )


def extract_parse_errors(rows: DataFrame) -> DataFrame:
    """Return one row per parse error, with ``file``, ``record_id``, ``column_name`` and ``text``.

    A line with too few or too many fields is reported in full, with a null ``column_name``.
    """
    return (
        rows.select(
            f"{PARSE_ERRORS_COL}.file",
            f"{PARSE_ERRORS_COL}.record_id",
            inline(f"{PARSE_ERRORS_COL}.lost"),
        )
        .filter(col("text").isNotNull())
        .withColumn("column_name", col("column_name").cast("string"))
    )


def infer_schema(cells: DataFrame) -> StructType:
    """Infer the narrowest type that fits all values in each column. ``NA`` counts as a string.

    String is the most expensive type to detect, and no later value can change it. Columns inferred
    as string from the first rows therefore skip the full scan that all other columns require.
    """
    # Without coalesce, limit would read that many rows per partition and send them all to one task.
    column_types = _column_types(cells.coalesce(1).limit(PREVIEW_ROWS), cells.columns)
    if unresolved_columns := [
        name for name in cells.columns if column_types.get(name) != "string"
    ]:
        column_types |= _column_types(cells, unresolved_columns)
    ddl_fields = (
        f"{quote_identifier(name)} {column_types.get(name, 'string')}"
        for name in cells.columns
    )
    return StructType.fromDDL(", ".join(ddl_fields))


def write_csv(rows: DataFrame, path: str, **options: str) -> None:
    """Write CSV to a new directory. Padding and microseconds round-trip via :func:`read_csv`."""
    lossless_options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    rows.write.options(**{**CSV_DIALECT, **lossless_options, **options}).csv(path)


def _column_types(cells: DataFrame, names: Sequence[str]) -> dict[str, str]:
    """Infer the common type of each named column, omitting columns with no non-null values."""
    types_df = (
        cells.select(posexplode(array(*map(column_named, names))))
        .filter(col("col").isNotNull())
        .select("pos", exported_cell_type(col("col")).alias("cell_type"))
        .groupBy("pos")
        .agg(common_type("cell_type"))
    )
    return {names[position]: type_name for position, type_name in types_df.collect()}


def _build_cast_sql(field: StructField, options: Mapping[str, str]) -> str:
    value_sql = quote_identifier(field.name)
    type_name = field.dataType.simpleString()
    if isinstance(field.dataType, IntegralType):
        value_sql = _STRIP_ZERO_FRACTION_SQL.format(value_sql)
    elif datetime_format := options.get(f"{type_name}Format"):
        value_sql = f"try_to_timestamp(trim({value_sql}), {_sql_string_literal(datetime_format)})"
    return f"try_cast({value_sql} AS {type_name})"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
