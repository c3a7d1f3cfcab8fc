"""Data quality checks to run on landed files before loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    desc,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
)

from stumpline.functions.cell_types import common_type, hand_typed_cell_type
from stumpline.functions.csv_text import count_cells, has_open_quote, split_cells
from stumpline.operators.joins import lookup
from stumpline.operators.ordered import (
    min_before,
    row_position,
    with_running_aggregates,
)
from stumpline.operators.ranking import top_n_per_group
from stumpline.operators.skew import apply_per_key
from stumpline.plans.landing.parsing import explode_data_lines, with_header
from stumpline.plans.loading.feeds import FEEDS
from stumpline.session import run_concurrently
from stumpline.sources.warehouse import Warehouse
from stumpline.sources.workspace import checkpoint_df


def infer_csv_schemas(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, for each file and header column."""
    files = files.select("file_id", "content")
    header_names = with_header(files).select(
        "file_id", posexplode(split_cells(col("header"))).alias("index", "column_name")
    )
    cell_types = (
        explode_data_lines(files)
        .select("file_id", posexplode(split_cells(col("line"))).alias("index", "cell"))
        .filter(col("cell") != "")
        .select(
            "file_id", "index", hand_typed_cell_type(col("cell")).alias("cell_type")
        )
    )
    inferred_type = common_type("cell_type")
    return (
        header_names.unionByName(cell_types, allowMissingColumns=True)
        .groupBy("file_id", (col("index") + 1).alias("position"))
        .agg(
            F.max("column_name").alias("column_name"),
            inferred_type.alias("inferred_type"),
        )
        .filter(col("column_name").isNotNull())
    )


def validate_lines(files: DataFrame) -> DataFrame:
    """Return each data line with a rejection ``reason``, which is null for valid lines."""
    files_with_header = with_header(files).withColumn(
        "header_cells", count_cells("header")
    )
    cell_count_diff = count_cells("line") - col("header_cells")
    reason = (
        when(col("line") == col("header"), "repeated_header")
        .when(has_open_quote("line"), "open_quote")
        .when(cell_count_diff < 0, "too_few_cells")
        .when(cell_count_diff > 0, "too_many_cells")
    )
    return explode_data_lines(files_with_header).select(
        "file_id", "line_no", "entity", reason.alias("reason"), "line"
    )


def quarantine_csv_lines(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write ``quarantined_lines`` and ``accepted_lines``, and return the quarantined lines."""
    lines = validate_lines(files)
    is_valid = col("reason").isNull()
    quarantined, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish("quarantined_lines", lines.filter(~is_valid)),
        lambda: warehouse.publish(
            "accepted_lines", lines.filter(is_valid).drop("reason")
        ),
    )
    return quarantined


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Find files whose header differs from their entity's most common header.

    Reports the added and missing columns, and whether all required columns are present.
    """
    headers = with_header(files).select("file_id", "entity", "header")
    header_counts = headers.groupBy("entity", col("header").alias("usual")).count()
    baseline_headers = top_n_per_group(
        header_counts, ["entity"], [desc("count"), "usual"], 1
    ).select("entity", "usual")

    actual_cols = split("header", ",")
    baseline_cols = split("usual", ",")
    has_required = lit(True)
    for entity, feed in FEEDS.items():
        missing_required = array_except(lit(list(feed.required)), actual_cols)
        has_required &= (col("entity") != entity) | (size(missing_required) == 0)
    return (
        lookup(headers, baseline_headers, ["entity"])
        .filter(col("header") != col("usual"))
        .select(
            "file_id",
            "entity",
            _join_sorted_names(array_except(actual_cols, baseline_cols)).alias("added"),
            _join_sorted_names(array_except(baseline_cols, actual_cols)).alias(
                "missing"
            ),
            has_required.alias("has_required"),
        )
    )


def find_repeated_files(files: DataFrame) -> DataFrame:
    """Find duplicate files, which have the same entity and content as an earlier file.

    Files are compared by digest to avoid shuffling their content.
    """
    dedup_key = ["digest", "entity"]
    order_cols = ["landed_at", "file_id"]
    digests = checkpoint_df(
        files.filter(col("content") != "").select(
            *order_cols, "entity", "path", sha2("content", 256).alias("digest")
        )
    )

    def rank_duplicates(df: DataFrame, hot: bool) -> DataFrame:
        first_file = min_before(struct(*order_cols))
        return with_running_aggregates(
            df, dedup_key, order_cols, hot, first=first_file, copy_no=row_position()
        )

    return (
        apply_per_key(digests, "digest", rank_duplicates)
        .filter(col("copy_no") > 1)
        .select(
            "file_id",
            "entity",
            "path",
            col("first.file_id").alias("first_file_id"),
            col("copy_no").cast("int"),
        )
    )


def _join_sorted_names(names: Column) -> Column:
    return array_join(sort_array(names), ",")
