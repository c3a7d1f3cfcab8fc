"""Landing jobs that read ``landing_files`` from a data directory. ``output`` is a warehouse path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stumpline.plans.landing import inspection
from stumpline.plans.landing.parsing import parse_landed_files
from stumpline.plans.loading.feeds import MATCHES
from stumpline.sources.datasets import read_table
from stumpline.sources.warehouse import Warehouse

# The subset of match feed columns present in manually created files.
LANDED_MATCH_COLUMNS = (
    "id",
    "season",
    "date",
    "venue",
    "team1",
    "team2",
    "winner",
    "result",
    "result_margin",
    "target_runs",
    "target_overs",
    "method",
    "player_id",
)


def read_landed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all match files into one schema, tolerating reordered columns and ragged rows."""
    files = read_table(spark, data_dir, "landing_files").filter(
        col("entity") == MATCHES.table
    )
    schema = StructType([MATCHES.schema[name] for name in LANDED_MATCH_COLUMNS])
    return parse_landed_files(files.select("file_id", "content"), schema)


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema to show where a single unexpected value changes a column type."""
    return inspection.infer_csv_schemas(read_table(spark, data_dir, "landing_files"))


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed lines with a reason, before a permissive read pads or truncates them."""
    files = read_table(spark, data_dir, "landing_files")
    return inspection.quarantine_csv_lines(files, Warehouse(spark, output))


def detect_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with header drift and report whether they can still be loaded."""
    return inspection.detect_header_drift(read_table(spark, data_dir, "landing_files"))


def find_repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates of earlier files, which would load the same rows twice."""
    return inspection.find_repeated_files(read_table(spark, data_dir, "landing_files"))
