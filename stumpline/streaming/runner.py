"""Start streaming queries whose checkpoints are stored alongside their output tables."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, timestamp_millis
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from stumpline.operators.compaction import compact_now_and_then
from stumpline.plans.loading.history import Run
from stumpline.sources import filesystem
from stumpline.sources.csv_files import PARSE_ERRORS_COL, read_csv_with_schema
from stumpline.sources.tables import Table
from stumpline.sources.warehouse import Warehouse

FILES_PER_BATCH = 1000

# State grows with the number of keys, so keep it on disk in RocksDB with changelog checkpointing.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Return a file stream reader with effectively no file age limit.

    By default, Spark skips files that are more than a week older than the newest one.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def watch_folder(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
    **options: str,
) -> DataFrame:
    """Stream the rows of new files in a directory using an explicit schema."""
    reader = file_stream_reader(spark, files_per_batch)
    if file_format != "csv":
        return reader.load(input_dir, file_format, schema, **options)
    return read_csv_with_schema(reader, input_dir, schema, options).drop(
        PARSE_ERRORS_COL
    )


@dataclass(frozen=True)
class StreamRunner:
    """Runs streaming queries against a warehouse with a common trigger.

    With an ``interval`` such as ``"30 seconds"``, queries run until stopped. Without one, they
    process all available data and terminate, and the next run resumes from the checkpoint.
    """

    warehouse: Warehouse
    interval: str | None = None

    def for_each_batch(
        self,
        stream_df: DataFrame,
        name: str,
        handler: Callable[[DataFrame, Run], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler(batch_df, batch)`` per micro-batch, replaying the last one after a crash.

        Batch names include the checkpoint's query ID and the batch ID, so they never collide across
        streams, or with this stream's earlier batches if its checkpoint is lost.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            metadata = filesystem.read_text(
                self.warehouse.spark, f"{self._checkpoint(name)}/metadata"
            )
            handler(batch_df, Run(f"{name}-{json.loads(metadata)['id']}", batch_id))

        return self._start(
            stream_df.writeStream.outputMode(mode).foreachBatch(process_batch), name
        )

    def keep_current(
        self,
        totals_df: DataFrame,
        name: str,
        table: Table,
        key: Sequence[str],
        side_df: DataFrame | None = None,
        then: Callable[[DataFrame | None, Run], None] = lambda df, batch: None,
    ) -> StreamingQuery:
        """Keep a table in sync with a streaming aggregate by upserting each batch's changed keys.

        Spark's state store holds the aggregate, so existing table rows are not read. After each
        upsert, ``then`` is called with the batch's rows from ``side_df``, an optional second stream
        that shares the checkpoint.
        """
        combined_df = totals_df.select(struct("*").alias("total"))
        if side_df is not None:
            side_struct_df = side_df.select(struct("*").alias("other"))
            combined_df = combined_df.unionByName(
                side_struct_df, allowMissingColumns=True
            )

        def upsert_batch(batch_df: DataFrame, batch: Run) -> None:
            if table.latest().number and not table.made_by(Run(batch.job, 0).name):
                raise RuntimeError(
                    f"{table.path} holds totals that this stream's checkpoint lacks"
                )
            try:
                # Spark commits state while computing a batch, so force evaluation even on a replay.
                batch_df.persist().count()
                table.upsert(
                    batch_df.dropna(subset="total").select("total.*"), key, batch.name
                )
                then(
                    side_df and batch_df.dropna(subset="other").select("other.*"), batch
                )
            finally:
                batch_df.unpersist()
            compact_now_and_then(table)

        return self.for_each_batch(combined_df, name, upsert_batch, mode="update")

    def input_files(self, name: str, batch: Run) -> DataFrame:
        """Return the ``address`` (URI) and ``modified_at`` of each input file in a batch.

        The stream must have a single file source. Files are listed from the checkpoint's source
        log, because empty files produce no rows.
        """
        spark = self.warehouse.spark
        log_path = f"{self._checkpoint(name)}/sources/0/{batch.number}"
        entries_df = spark.read.json(
            log_path if filesystem.exists(spark, log_path) else f"{log_path}.compact",
            "path string, timestamp long, batchId long",
        )
        return entries_df.filter(col("batchId") == batch.number).select(
            col("path").alias("address"),
            timestamp_millis("timestamp").alias("modified_at"),
        )

    def to_folder(self, stream_df: DataFrame, name: str) -> StreamingQuery:
        """Append the stream to the Parquet directory ``name`` with exactly-once semantics."""
        writer = stream_df.writeStream.format("parquet").option(
            "path", self.warehouse.path(name)
        )
        return self._start(writer, name)

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _apply_default_conf(self.warehouse.spark, STATE_STORE_DEFAULTS):
            return writer.trigger(**trigger).start(
                checkpointLocation=self._checkpoint(name)
            )

    def _checkpoint(self, name: str) -> str:
        return self.warehouse.path(f"_checkpoints/{name}")


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
