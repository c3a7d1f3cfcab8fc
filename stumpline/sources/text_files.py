"""Read directories of small text files into DataFrames with one row per file."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    element_at,
    lit,
    ltrim,
    parse_url,
    replace,
    split,
    url_decode,
    xxhash64,
)

from stumpline.operators.skew import dealt_out
from stumpline.sources import filesystem

_LISTING_SCHEMA = "name string, size_bytes long, modified_at timestamp"
_FILES_PER_BATCH = 64


def read_whole_files(spark: SparkSession, root: str, pattern: str = "") -> DataFrame:
    """Recursively read the files under ``root``, one row per file.

    Returns ``name`` (relative to ``root``), ``size_bytes``, ``modified_at`` and ``content``. Only
    files whose name contains a match for the regex ``pattern`` are read.

    Spark's built-in sources skip empty files and names that start with a dot or an underscore, and
    fail on colons. Tasks therefore list and read the files through Arrow, which supports local and
    mounted filesystems, HDFS, S3 and GCS.
    """
    root = filesystem.address(spark, root)

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root_path = fs.FileSystem.from_uri(root)
        entries = arrow_fs.get_file_info(fs.FileSelector(root_path, recursive=True))
        files = [entry for entry in entries if entry.is_file]
        names = [file.path.removeprefix(root_path.rstrip("/")) for file in files]
        columns = {
            "name": pa.array(names, pa.string()),
            "size_bytes": pa.array([file.size for file in files], pa.int64()),
            "modified_at": pa.array(
                [file.mtime for file in files], pa.timestamp("us", "UTC")
            ),
        }
        yield from pa.table(columns).to_batches(max_chunksize=100_000)

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root_path = fs.FileSystem.from_uri(root)
        for batch in batches:
            for start in range(0, batch.num_rows, _FILES_PER_BATCH):
                files = batch.slice(start, _FILES_PER_BATCH)
                contents = []
                for name in files["name"].to_pylist():
                    with arrow_fs.open_input_file(root_path.rstrip("/") + name) as file:
                        contents.append(file.read().decode(errors="replace"))
                yield files.append_column("content", pa.array(contents))

    files_df = (
        spark.range(0, 1, 1, 1)
        .mapInArrow(list_files, _LISTING_SCHEMA)
        .filter(col("name").rlike(pattern))
    )
    return dealt_out(files_df, "name").mapInArrow(
        read_contents, f"{_LISTING_SCHEMA}, content string"
    )


def landing_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read ``<landing_dir>/<entity>/*.csv`` as the ``landing_files`` table."""
    files_df = read_whole_files(spark, landing_dir, r"\A/[^/]+/[^/]*\.csv\z")
    path = concat(lit(landing_dir.rstrip("/")), "name")
    return files_df.select(
        *landing_file_columns(path, col("modified_at"), col("content"))
    )


def landing_file_columns(
    path: Column, landed_at: Column, content: Column
) -> list[Column]:
    """Build the ``landing_files`` columns, taking the entity from the file's parent directory."""
    return [
        xxhash64(path).alias("file_id"),
        element_at(split(path, "/"), -2).alias("entity"),
        path.alias("path"),
        landed_at.alias("landed_at"),
        ltrim(content, lit("\N{BYTE ORDER MARK}")).alias("content"),
    ]


def uri_to_path(uri: Column) -> Column:
    """Extract the URL-decoded path from a file URI, dropping the scheme and host."""
    # A plus sign is literal in a path, so escape it or url_decode would turn it into a space.
    return url_decode(replace(parse_url(uri, lit("PATH")), lit("+"), lit("%2B")))
