"""Versioned Parquet tables with atomic commits.

Spark writes each change to a staging directory, which is then renamed into place. Readers therefore
never see a partial write, a failed job leaves the table unchanged, and no data is overwritten or
deleted.
"""

import json
import logging
import math
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from itertools import chain
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from stumpline.sources import filesystem
from stumpline.sources.counting import inserted_count
from stumpline.sources.datasets import create_local_df

logger = logging.getLogger(__name__)

# A merge that is retried after a crash reads its own version and the previous one, and a
# compaction may have committed another since.
VERSIONS_IN_USE = 3

# Versions are never deleted, so use a codec with a higher compression ratio than Spark's default.
_COMPRESSION = "zstd"

_VERSION_PREFIX = "version="
_VERSION_FILE = "_version.json"
_WRITE_VERSION_COL = "_written_in"


@dataclass(frozen=True)
class Partitioning:
    """Partition spec that splits a table into ``<name>=<value>`` directories.

    ``value`` is evaluated per row. It must be a non-null string that is safe in a directory name.
    """

    name: str
    value: Column


@dataclass(frozen=True)
class Version:
    """Metadata for a table snapshot. Version 0 is the state before the first write.

    ``folders`` maps each partition to its data directories, and ``batch`` names the batch that
    committed the version. If ``key`` is set, newer rows supersede older rows with the same key.
    """

    number: int = 0
    batch: str | None = None
    rows_written: int = 0
    partitioned_by: str | None = None
    schema: dict = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)


class Table:
    """A Parquet table in which every write commits a new numbered version.

    A version stores only the rows it wrote and references the directories it retains. If two
    writers try to commit the same version number, the second fails.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ):
        self.spark = spark
        self.path = path
        self.partitioning = partitioning

    def latest(self) -> Version:
        """Return the latest version. Numbers are contiguous, so binary search avoids a listing."""

        def is_missing(number: int) -> bool:
            return not filesystem.exists(
                self.spark, f"{self.path}/{_VERSION_PREFIX}{number}"
            )

        upper = 1
        while not is_missing(upper):
            upper *= 2
        return self.version(
            bisect_left(range(1, upper), True, lo=upper // 2, key=is_missing)
        )

    def version(self, number: int) -> Version:
        """Load the metadata for the given version number."""
        if number == 0:
            return Version()
        metadata_path = f"{self.path}/{_VERSION_PREFIX}{number}/{_VERSION_FILE}"
        return Version(**json.loads(filesystem.read_text(self.spark, metadata_path)))

    def made_by(
        self, batch: str | None, latest: Version | None = None
    ) -> Version | None:
        """Return the version committed by a batch, or None if the batch is not committed."""
        if batch is None:
            return None
        latest = latest or self.latest()
        marker_path = self._receipt(batch)
        if latest.batch == batch:
            return latest
        if not filesystem.exists(self.spark, marker_path):
            return None
        return self.version(int(filesystem.read_text(self.spark, marker_path)))

    def read(
        self, partitions: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read the given partitions of a version, by default all partitions of the latest."""
        version = version or self.latest()
        if version.number == 0:
            raise FileNotFoundError(f"There is no table at {self.path}")
        selected = version.folders if partitions is None else partitions
        folders = [
            folder for name in selected for folder in version.folders.get(name, [])
        ]
        return self._standing(folders, version).drop(_WRITE_VERSION_COL)

    def in_parts(self, version: Version, most: int = 32) -> list[DataFrame]:
        """Split a version into up to ``most`` disjoint chunks of whole batches, oldest first.

        A keyed table is returned as one chunk, because later batches supersede earlier rows.
        """
        by_version = {}
        for folder in chain.from_iterable(version.folders.values()):
            number = int(folder.partition("/")[0].removeprefix(_VERSION_PREFIX))
            by_version.setdefault(number, []).append(folder)
        if version.key or not by_version:
            return [self.read(version=version)]
        numbers = sorted(by_version)
        size = math.ceil(len(by_version) / most)
        chunks = (
            numbers[start : start + size] for start in range(0, len(numbers), size)
        )
        return [
            self._standing([f for n in chunk for f in by_version[n]], version)
            for chunk in chunks
        ]

    def written_in(self, version: Version) -> DataFrame:
        """Read only the rows written by the given version."""
        prefix = f"{_VERSION_PREFIX}{version.number}/"
        added = [
            f
            for f in chain.from_iterable(version.folders.values())
            if f.startswith(prefix)
        ]
        return self._standing(added, version).drop(_WRITE_VERSION_COL)

    def count_kept(self, version: Version) -> int:
        """Count the rows in the directories that a version retains from earlier versions."""
        prefix = f"{_VERSION_PREFIX}{version.number}/"
        retained = [
            f
            for f in chain.from_iterable(version.folders.values())
            if not f.startswith(prefix)
        ]
        return self._standing(retained, version).count() if retained else 0

    def superseded_folders(self, keep: int = VERSIONS_IN_USE) -> list[str]:
        """List the data directories that none of the last ``keep`` versions references.

        They are safe to delete once nothing is reading an older version.
        """
        versions = [
            self.version(number) for number in range(self.latest().number, 0, -1)
        ]
        referenced = [
            set(chain.from_iterable(version.folders.values())) for version in versions
        ]
        unreferenced = set().union(*referenced[keep:]).difference(*referenced[:keep])
        return sorted(f"{self.path}/{folder}" for folder in unreferenced)

    def append(self, rows: DataFrame, batch: str, may_add: Collection[str] = ()) -> int:
        """Append a batch unless it is already committed, and return its row count.

        As in a SQL table, columns are matched by name and numeric types are cast. Missing columns
        are filled with nulls. Unknown columns are rejected unless listed in ``may_add``, in which
        case they are added to the schema.
        """
        previous = self.latest()
        if committed := self.made_by(batch, previous):
            return committed.rows_written
        rows = (
            _align_to_schema(rows, previous.schema, may_add)
            if previous.number
            else rows
        )
        staging_dir, count = self._stage(rows, previous)

        # Rebase onto concurrent commits, provided the schema and partitioning are unchanged.
        current = self.latest()
        if committed := self.made_by(batch, current):
            return committed.rows_written
        if (current.schema, current.partitioned_by) == (
            previous.schema,
            previous.partitioned_by,
        ):
            previous = current
        change = Version(batch=batch, rows_written=count, folders=previous.folders)
        return self._commit(staging_dir, rows.schema, change, previous).rows_written

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        batch: str,
        based_on: Version | None = None,
    ) -> Version:
        """Upsert rows by ``key``, unless the batch is already committed.

        This is merge-on-read: only the incoming rows are written, and reads filter out superseded
        rows until compaction drops them.
        """
        previous = based_on or self.latest()
        if committed := self.made_by(batch, previous):
            return committed
        if previous.number and previous.key != list(key):
            raise ValueError(f"{self.path} has the key {previous.key}, not {list(key)}")
        rows = rows.withColumn(_WRITE_VERSION_COL, lit(previous.number + 1))
        rows = (
            _align_to_schema(rows, previous.schema, rows.columns)
            if previous.number
            else rows
        )
        staging_dir, count = self._stage(rows, previous)
        change = Version(
            batch=batch, rows_written=count, folders=previous.folders, key=list(key)
        )
        return self._commit(staging_dir, rows.schema, change, previous)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        batch: str | None = None,
        based_on: Version | None = None,
    ) -> Version:
        """Overwrite the given partitions, or the whole table by default.

        Retrying a committed ``batch`` is a no-op. If the rows were derived from this table,
        ``based_on`` must be the version that was read, so that a concurrent commit fails the write.
        """
        previous = based_on or self.latest()
        if committed := self.made_by(batch, previous):
            return committed
        is_full_overwrite = partitions is None
        staging_dir, count = self._stage(
            rows, Version() if is_full_overwrite else previous
        )
        replaced = set(previous.folders if is_full_overwrite else partitions)
        retained = {
            name: paths
            for name, paths in previous.folders.items()
            if name not in replaced
        }
        change = Version(batch=batch, rows_written=count, folders=retained)
        return self._commit(staging_dir, rows.schema, change, previous)

    def rewrite(
        self,
        folders: set[str],
        repartition: Callable[[DataFrame], DataFrame],
        based_on: Version,
    ) -> Version:
        """Write the rows of some folders anew, partitioned by ``arrange``. The content stays."""
        df = repartition(self._standing(sorted(folders), based_on))
        staging_dir, count = self._stage(df, based_on)
        retained = {
            n: [f for f in paths if f not in folders]
            for n, paths in based_on.folders.items()
        }
        change = Version(rows_written=count, folders=retained, key=based_on.key)
        return self._commit(staging_dir, df.schema, change, based_on)

    def _standing(self, folders: Sequence[str], version: Version) -> DataFrame:
        """Read the given directories, dropping rows superseded by a later write among them."""
        schema = StructType.fromJson(version.schema)
        if not folders:
            return create_local_df(self.spark, [], schema)
        paths = (f"{self.path}/{folder}" for folder in folders)
        df = self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        if (
            not version.key
            or len({folder.partition("/")[0] for folder in folders}) == 1
        ):
            return df
        recency = rank().over(
            Window.partitionBy(*version.key).orderBy(desc(_WRITE_VERSION_COL))
        )
        return (
            df.withColumn("_recency", recency)
            .filter(col("_recency") == 1)
            .drop("_recency")
        )

    def _receipt(self, batch: str) -> str:
        return f"{self.path}/_batches/batch={quote(batch, safe='')}"

    def _leave_receipt(self, version: Version) -> None:
        """Write a commit marker that maps a batch to its version number.

        This runs before the next version is committed, so no list of batches has to be maintained.
        """
        if version.batch is not None:
            temp_path = filesystem.new_staging_path(self.path)
            filesystem.write_text(self.spark, temp_path, str(version.number))
            with suppress(FileExistsError):
                filesystem.move(self.spark, temp_path, self._receipt(version.batch))

    def _stage(self, rows: DataFrame, base: Version) -> tuple[str, int]:
        """Stage rows to commit on top of ``base``, and return the directory and row count."""
        partition_col = self.partitioning.name if self.partitioning else None
        if base.number and base.partitioned_by != partition_col:
            raise ValueError(
                f"{self.path} is partitioned by {base.partitioned_by}, not {partition_col}"
            )
        if self.partitioning:
            rows = rows.withColumn(partition_col, self.partitioning.value)
        staging_dir = filesystem.new_staging_path(self.path)

        def write(df: DataFrame) -> None:
            df.write.parquet(
                f"{staging_dir}/rows",
                partitionBy=partition_col,
                compression=_COMPRESSION,
            )

        return staging_dir, inserted_count(rows, write)

    def _commit(
        self, staging_dir: str, schema: StructType, change: Version, previous: Version
    ) -> Version:
        """Commit the staged rows and the directories retained by ``change`` as the next version."""
        self._leave_receipt(previous)
        change, retained = replace(change, number=previous.number + 1), change.folders
        version_dir = f"{_VERSION_PREFIX}{change.number}"
        partition_col, added = None, {"all": f"{version_dir}/rows"}
        if self.partitioning:
            partition_col = self.partitioning.name
            names = filesystem.list_children(
                self.spark, f"{staging_dir}/rows", f"{partition_col}="
            )
            added = {
                name.partition("=")[2]: f"{version_dir}/rows/{name}" for name in names
            }
        folders = retained | {
            name: [*retained.get(name, []), folder] for name, folder in added.items()
        }
        schema_json = schema.toNullable().jsonValue()
        version = replace(
            change, partitioned_by=partition_col, schema=schema_json, folders=folders
        )
        filesystem.write_text(
            self.spark, f"{staging_dir}/{_VERSION_FILE}", json.dumps(asdict(version))
        )
        filesystem.move(self.spark, staging_dir, f"{self.path}/{version_dir}")
        logger.info(
            "Wrote %s rows to %s/%s", version.rows_written, self.path, version_dir
        )
        return version


def _align_to_schema(
    rows: DataFrame, schema_json: dict, may_add: Collection[str]
) -> DataFrame:
    schema = StructType.fromJson(schema_json)
    new_fields = [column for column in rows.schema if column.name not in schema.names]
    if unknown := [column.name for column in new_fields if column.name not in may_add]:
        raise ValueError(f"The table has no column {', '.join(unknown)}")
    missing = [name for name in schema.names if name not in rows.columns]
    return rows.withColumns(dict.fromkeys(missing, lit(None))).to(
        StructType([*schema, *new_fields])
    )
