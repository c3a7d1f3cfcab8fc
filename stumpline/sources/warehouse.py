"""The serving store interface and its Parquet warehouse implementation."""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from stumpline.operators.joins import lookup
from stumpline.sources import filesystem
from stumpline.sources.journals import Journal
from stumpline.sources.tables import Partitioning, Table
from stumpline.sources.workspace import new_scratch_path


class ServingStore(Protocol):
    """The target of a load: a :class:`Warehouse` or a SQL database."""

    def append(
        self,
        table: str,
        df: DataFrame,
        batch: str,
        partitioning: Partitioning | None = None,
    ) -> int:
        """Append a batch atomically and idempotently, and return its row count."""

    def batch_rows(self, table: str, batch: str) -> int | None:
        """Return the number of rows a batch wrote, or None if it is not committed."""

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` for all readers, and return the stored rows."""

    def read(self, table: str) -> DataFrame:
        """Read all rows of a table."""

    def count(self, table: str, known_batch: str | None = None) -> int:
        """Count a table's rows. The recorded row count of ``known_batch`` may be reused."""


class Warehouse:
    """A directory of Parquet tables on storage shared by the whole cluster.

    ``root`` defaults to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_path(spark, "warehouse")

    def path(self, name: str) -> str:
        """Return the directory of a table, model or streaming checkpoint."""
        return f"{self.root}/{name}"

    def table(self, name: str, partitioning: Partitioning | None = None) -> Table:
        """Return the named table. ``partitioning`` is only needed for writes."""
        return Table(self.spark, self.path(name), partitioning)

    def derived_columns(self, table: str) -> Table:
        """Return the keyed side table for columns that change after a table's rows are written."""
        return self.table(f"{table}_derived")

    def journal(self, name: str) -> Journal:
        """Return the named journal, such as the load audit."""
        return Journal(self.spark, self.path(name))

    def publish(
        self,
        table: str,
        df: DataFrame,
        partitioning: Partitioning | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite a plain Parquet directory with ``df``, and return the stored rows.

        Any Parquet reader can read the result. ``check`` validates the staged rows and can raise to
        leave the existing data in place.
        """
        if filesystem.list_children(
            self.spark, self.path(table), ("entry=", "version=")
        ):
            raise FileExistsError(f"{self.path(table)} is a journal or a serving table")
        reader = self.spark.read.schema(df.schema).option("recursiveFileLookup", True)
        staging_dir = filesystem.new_staging_path(self.path(table))
        if partitioning:
            df = df.withColumn(partitioning.name, partitioning.value)
        df.write.parquet(staging_dir, partitionBy=partitioning and partitioning.name)
        if check:
            check(reader.parquet(staging_dir))
        filesystem.replace_with_backup(self.spark, staging_dir, self.path(table))
        return reader.parquet(self.path(table))

    def append(
        self,
        table: str,
        df: DataFrame,
        batch: str,
        partitioning: Partitioning | None = None,
    ) -> int:
        """Append a batch atomically and idempotently, and return its row count."""
        return self.table(table, partitioning).append(df, batch)

    def batch_rows(self, table: str, batch: str) -> int | None:
        """Return the number of rows a batch wrote, or None if it is not committed."""
        version = self.table(table).made_by(batch)
        return version and version.rows_written

    def read(self, table: str) -> DataFrame:
        """Read the current rows of a table or journal, joined with any derived columns."""
        df = self._stored(table)
        derived = self.derived_columns(table)
        version = derived.latest()
        return (
            lookup(df, derived.read(version=version), version.key)
            if version.number
            else df
        )

    def count(self, table: str, known_batch: str | None = None) -> int:
        """Count a table's rows.

        If ``known_batch`` is the latest commit and the table has no upsert key, the row count
        recorded at write time is reused and only the remaining files are scanned.
        """
        if known_batch:
            version = self.table(table).latest()
            if version.batch == known_batch and not version.key:
                return self.table(table).count_kept(version) + version.rows_written
        return self._stored(table).count()

    def _stored(self, name: str) -> DataFrame:
        version = self.table(name).latest()
        if version.number:
            return self.table(name).read(version=version)
        return self.spark.read.parquet(self.path(name), recursiveFileLookup=True)
