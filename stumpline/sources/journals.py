"""Append-only Parquet tables for data such as audit records, logs and notifications."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stumpline.sources import filesystem
from stumpline.sources.datasets import create_local_df


class Journal:
    """An append-only table with one directory per batch, designed for concurrent writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def has(self, batch_id: str) -> bool:
        """Return whether the batch has been written."""
        return filesystem.exists(self.spark, self._folder(batch_id))

    def read(self, *batch_ids: str, schema: StructType | None = None) -> DataFrame:
        """Read the given batches, or all batches if none are specified.

        Passing ``schema`` skips the inference job and lets a journal with no batches read as empty.
        """
        if schema and not filesystem.exists(self.spark, self.path):
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        paths = [self._folder(batch_id) for batch_id in batch_ids] or [self.path]
        return reader.parquet(*paths, recursiveFileLookup=True)

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append a batch idempotently, skipping the write if ``batch_id`` already exists."""
        if not self.has(batch_id):
            staging_path = filesystem.new_staging_path(self.path)
            df.write.parquet(staging_path)
            filesystem.move(self.spark, staging_path, self._folder(batch_id))

    def _folder(self, batch_id: str) -> str:
        return f"{self.path}/entry={quote(batch_id, safe='')}"
