"""Upsert batches of changes into a table, writing only new and updated rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, floor, lit, pmod

from stumpline.operators.compaction import compact_now_and_then, rebalanced
from stumpline.operators.joins import lookup, prefilter_by_keys
from stumpline.sources.tables import Partitioning, Table, Version

# Flag column that distinguishes existing rows from incoming rows while a merge is resolved.
IS_STORED = "_is_stored"

# Up to this many partitions, every task may write a file to each. Above it, rows are rebalanced.
MAX_FILES_PER_TASK = 16

# A larger batch may have too many keys to broadcast, so the existing rows are prefiltered.
SMALL_BATCH_ROWS = 5000


@dataclass(frozen=True)
class MergeResult:
    """The result of a merge: the committed version and the affected partitions."""

    table: Table
    version: Version
    partitions: list[str]
    batch_rows: int
    is_repeat: bool

    def changed(self) -> DataFrame:
        """Return the rows written by the merge."""
        return self.table.written_in(self.version)

    def after(self, within: Sequence[str]) -> DataFrame:
        """Return the post-merge rows that match a changed row on the ``within`` columns."""
        return self._related(self.version, within)

    def before(self, within: Sequence[str]) -> DataFrame:
        """Return the pre-merge rows that match a changed row on the ``within`` columns."""
        if self.version.number == 1:
            return self.table.read([], self.version)
        return self._related(self.table.version(self.version.number - 1), within)

    def _related(self, version: Version, within: Sequence[str]) -> DataFrame:
        return _semi_join(
            self.table.read(self.partitions, version), self.changed(), within
        )


def range_buckets(key: Column, width: int, num_buckets: int = 16_384) -> Partitioning:
    """Assign ranges of ``width`` consecutive keys round-robin to a fixed number of buckets.

    New rows tend to have adjacent keys, so a batch affects few buckets, while the bucket count
    stays bounded for any key distribution. Choose ``width`` so that ``width * num_buckets``
    exceeds the expected key range; otherwise old and new rows share buckets.
    """
    bucket = pmod(floor(key / width), lit(num_buckets)).cast("string")
    return Partitioning(f"bucket_{width}x{num_buckets}", coalesce(bucket, lit("none")))


def merge_into(
    table: Table,
    changes: DataFrame,
    key: Sequence[str],
    resolve: Callable[[DataFrame], DataFrame],
    batch: str,
    within: Sequence[str] | None = None,
    regroup: bool = True,
) -> MergeResult:
    """Resolve ``changes`` against the existing rows and upsert the result by ``key``.

    ``resolve`` receives the changes and the existing rows that match them on ``within``, which
    defaults to the key. It must return only new or updated rows. Other existing rows are rarely
    shuffled and never rewritten, and only the affected buckets are scanned. Disable ``regroup``
    to skip rebalancing if ``resolve`` already leaves each bucket's rows in few tasks.

    The merge is idempotent: if ``batch`` was already merged, nothing is written and its result is
    returned again, so a job that failed after the merge can retry its remaining steps.
    """
    rows_per_partition = _count_rows_per_partition(table, changes)
    affected_partitions = sorted(rows_per_partition)
    batch_rows = sum(rows_per_partition.values())
    base_version = table.latest()
    candidates = changes.withColumn(IS_STORED, lit(False))
    if not base_version.folders.keys().isdisjoint(affected_partitions):
        existing = table.read(affected_partitions, base_version)
        if batch_rows > SMALL_BATCH_ROWS:
            existing = prefilter_by_keys(existing, changes, within or key)
        existing = _semi_join(existing, changes, within or key).withColumn(
            IS_STORED, lit(True)
        )
        candidates = existing.unionByName(candidates, allowMissingColumns=True)
    upserts = resolve(candidates).drop(IS_STORED)
    if regroup:
        upserts = rebalance_for_write(
            upserts, table.partitioning, len(affected_partitions)
        )
    version = table.upsert(upserts, key, batch, base_version)
    compact_now_and_then(table)
    return MergeResult(
        table,
        version,
        affected_partitions,
        batch_rows,
        is_repeat=version.number <= base_version.number,
    )


def rebalance_for_write(
    rows: DataFrame, partitioning: Partitioning | None, partitions: int
) -> DataFrame:
    """Rebalance rows before a write to many partitions, to avoid producing many small files."""
    return rows if partitions <= MAX_FILES_PER_TASK else rebalanced(rows, partitioning)


def _semi_join(rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return lookup(rows, keys_df.select(*keys).distinct(), keys, "left_semi")


def _count_rows_per_partition(table: Table, rows: DataFrame) -> dict[str, int]:
    """Count rows per affected partition. The partition count is bounded, so collecting is safe."""
    return dict(rows.groupBy(table.partitioning.value).count().collect())
