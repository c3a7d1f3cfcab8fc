"""Ingest each file in a landing directory exactly once, then archive it.

A feed's exports share one header and can be of any size, so :func:`ingest_new_files` reads them
with Spark's CSV source. Manually created files are small but each has its own header, so
:func:`ingest_hand_made_files` parses them individually.
"""

from dataclasses import replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from stumpline.plans.landing.parsing import parse_landed_files
from stumpline.plans.loading.feeds import DELIVERIES, FEEDS, Feed, clean_deliveries
from stumpline.plans.loading.history import (
    LOAD_AUDIT,
    Run,
    load_batch_name,
    record_load,
)
from stumpline.plans.loading.loads import load_rows
from stumpline.session import run_concurrently
from stumpline.sources import filesystem, schemas
from stumpline.sources.csv_files import read_csv_with_schema
from stumpline.sources.text_files import landing_file_columns, uri_to_path
from stumpline.sources.warehouse import ServingStore, Warehouse
from stumpline.streaming.runner import (
    FILES_PER_BATCH,
    StreamRunner,
    file_stream_reader,
    watch_folder,
)

INGESTED_FILES = "ingested_files"


def ingest_new_files(
    feed: Feed,
    landing_dir: str,
    runner: StreamRunner,
    archive: str | None = None,
    store: ServingStore | None = None,
    **csv_options: str,
) -> StreamingQuery:
    """Clean each new CSV file in ``landing_dir`` and append it to the feed's serving table.

    Files must have the feed's declared columns, in order. They are moved to ``archive`` once their
    batch is committed and audited. If the checkpoint is lost, the stream loads every file still in
    the landing directory.
    """
    warehouse = runner.warehouse
    stream_name = f"{feed.table}_exports"
    raw_df = read_csv_with_schema(
        file_stream_reader(warehouse.spark), landing_dir, feed.schema, csv_options
    )

    def clean(df: DataFrame) -> DataFrame:
        return _clean_per_file(feed, df).drop("file_id")

    def ingest_batch(batch_df: DataFrame, batch: Run) -> None:
        if not warehouse.journal(LOAD_AUDIT).has(load_batch_name(batch, feed.table)):
            load_rows(
                replace(feed, clean=clean),
                batch_df,
                warehouse,
                store or warehouse,
                batch,
            )
        if archive:
            _archive_inputs(
                runner.input_files(stream_name, batch), f"{archive}/{batch.name}"
            )

    with_file_id_df = raw_df.withColumn("file_id", xxhash64("_metadata.file_path"))
    return runner.for_each_batch(with_file_id_df, stream_name, ingest_batch)


def watch_csv_files(
    spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream ``<landing_dir>/<entity>/*.csv`` with one row per file."""
    files_df = file_stream_reader(spark, files_per_batch).text(
        f"{landing_dir}/*/*.csv", wholetext=True
    )
    uri = col("_metadata.file_path")
    landed_at = col("_metadata.file_modification_time")
    return files_df.select(
        *landing_file_columns(uri_to_path(uri), landed_at, col("value"))
    )


def watch_bundles(
    spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet bundles in which each row holds one landing file."""
    return watch_folder(
        spark, landing_dir, schemas.LANDING_FILES, files_per_batch=files_per_batch
    )


def ingest_hand_made_files(
    files_df: DataFrame, runner: StreamRunner, archive: str | None = None
) -> StreamingQuery:
    """Parse and clean each file, append it to its entity's serving table, and audit the load.

    Every row keeps its ``file_id`` and ``line_no``. Empty files and files for unknown entities are
    recorded but not loaded. Each step of a batch is idempotent, and the inputs are moved to
    ``archive`` only after the last step, so an interruption neither loses nor reloads a file.
    """
    warehouse = runner.warehouse
    spark = warehouse.spark
    file_journal = warehouse.journal(INGESTED_FILES)

    def load_feed(feed: Feed, batch_df: DataFrame, batch: Run) -> None:
        feed_files_df = batch_df.filter(col("entity") == feed.table).select(
            "file_id", "content"
        )
        cleaned_df = _clean_per_file(
            feed, parse_landed_files(feed_files_df, feed.schema)
        )
        table = warehouse.table(feed.table, feed.layout())
        inserted_count = table.append(
            cleaned_df, batch.name, may_add=("file_id", "line_no")
        )
        record_load(warehouse, batch, feed.table, inserted_count)

    def ingest_batch(batch_df: DataFrame, batch: Run) -> None:
        input_files_df = runner.input_files("ingest", batch)
        if not file_journal.has(batch.name):
            batch_df.persist()
            try:
                run_concurrently(
                    spark,
                    *(partial(load_feed, f, batch_df, batch) for f in FEEDS.values()),
                )
                file_journal.append(
                    _with_empty_files(batch_df, input_files_df), batch.name
                )
            finally:
                batch_df.unpersist()
        if archive:
            _archive_inputs(input_files_df, f"{archive}/{batch.name}")

    return runner.for_each_batch(files_df, "ingest", ingest_batch)


def loaded_rows_per_file(warehouse: Warehouse) -> DataFrame:
    """Return every ingested file with its row count in the serving tables."""
    matches, deliveries, players = (
        warehouse.read(table).select("file_id") for table in FEEDS
    )
    counts_df = matches.union(deliveries).union(players).groupBy("file_id").count()
    return (
        warehouse.journal(INGESTED_FILES)
        .read()
        .join(counts_df, "file_id", "left")
        .select("file_id", "entity", zeroifnull("count").alias("loaded_rows"))
    )


def _clean_per_file(feed: Feed, df: DataFrame) -> DataFrame:
    """Clean each file as a separate load, since cross-file totals would depend on batching."""
    return (
        clean_deliveries(df, within=["file_id"])
        if feed is DELIVERIES
        else feed.clean(df)
    )


def _with_empty_files(batch_df: DataFrame, input_files_df: DataFrame) -> DataFrame:
    """Return a batch's file metadata, including CSV files for which Spark produced no row."""
    file_cols = landing_file_columns(
        uri_to_path(col("address")), col("modified_at"), lit("")
    )
    csv_files_df = input_files_df.filter(col("address").endswith(".csv")).select(
        *file_cols
    )
    return batch_df.unionByName(csv_files_df.join(batch_df, "path", "left_anti")).drop(
        "content"
    )


def _archive_inputs(input_files_df: DataFrame, archive_dir: str) -> None:
    """Move a batch's input files (at most ``files_per_batch``) to the archive.

    Spark's built-in archiving waits for the next batch, so it never archives the last one.
    """
    spark = input_files_df.sparkSession
    for row in input_files_df.collect():
        source = unquote(row.address)
        parent, name = source.split("/")[-2:]
        if filesystem.exists(spark, source):
            filesystem.move(spark, source, f"{archive_dir}/{parent}/{name}")
