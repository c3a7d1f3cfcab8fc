"""Handle data skew and low parallelism with hot key detection, salting and repartitioning."""

import logging
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64, zeroifnull

from stumpline.functions import ColumnOrName
from stumpline.operators.joins import lookup
from stumpline.sources.workspace import materialised

logger = logging.getLogger(__name__)

# A key with more rows than this is treated as hot.
HOT_KEY_ROWS = 20_000

# A task can run several sorts of this many rows in a few hundred megabytes of memory.
ROWS_PER_TASK = 400_000

# A transformation that takes the rows of a subset of keys and a flag for whether they are hot.
KeyedJob = Callable[[DataFrame, bool], DataFrame]


def apply_per_key(
    rows: DataFrame, key: str, job: KeyedJob, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Apply a job that processes each key independently. Rows with a null key are dropped.

    Regular keys are passed to ``job(rows, False)`` partitioned by the key, so all its windows and
    aggregations reuse one shuffle. Any hot keys are passed to ``job(rows, True)`` without
    repartitioning, and the job must then avoid operations that move a whole key into one task.
    """
    regular_df, hot_df = split_hot_keys(rows, key, hot_rows)
    result = job(regular_df.repartition(key), False)
    return result if hot_df is None else result.unionByName(job(hot_df, True))


def split_hot_keys(
    rows: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into ``(regular, hot)``, where a hot key has more than ``hot_rows`` rows.

    ``hot`` is None if there are no hot keys. Detection costs one scan of the key column. Rows with
    a null key are dropped. Hot keys are joined rather than collected, so there can be any number.
    """
    rows = rows.filter(col(key).isNotNull())
    hot_keys = rows.groupBy(key).count().filter(col("count") > hot_rows).select(key)
    if hot_keys.isEmpty():
        return rows, None
    logger.info("Some values of %s are hot and take a slower way", key)
    hot_keys = materialised(hot_keys)
    return lookup(rows, hot_keys, [key], "left_anti"), lookup(
        rows, hot_keys, [key], "left_semi"
    )


def with_salt(
    rows: DataFrame, keys: Sequence[str], salt_by: str, rows_per_salt: int
) -> DataFrame:
    """Add a 1-based salt column ``part`` by hashing each group's distinct ``salt_by`` values.

    A group of at most ``rows_per_salt`` rows is not split, and a larger one is split into parts of
    about that size. Each part can then be collected into an array, regardless of group size.
    """
    salt_counts = rows.groupBy(*keys).agg(
        ceil(count("*") / rows_per_salt).alias("_parts")
    )
    salt = zeroifnull(pmod(xxhash64(salt_by), "_parts")) + 1
    large_groups = salt_counts.filter(col("_parts") > 1)
    return (
        lookup(rows, large_groups, keys)
        .withColumn("part", salt.cast("int"))
        .drop("_parts")
    )


def dealt_out(rows: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition to the configured shuffle partition count before a step that multiplies rows.

    Based on input size alone, Spark would run that step in a single task.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_bounded(rows: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition by non-skewed keys, with at most about ``ROWS_PER_TASK`` rows per partition.

    Spark sizes partitions by compressed bytes, which greatly underestimates the memory needed to
    sort repetitive rows. Counting the rows costs one scan of the columns they are filtered on.
    """
    spark = rows.sparkSession
    required_partitions = math.ceil(rows.count() / ROWS_PER_TASK)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return rows.repartition(*keys)
    # A join would reshuffle these rows if they had fewer partitions than its other side.
    return rows.repartition(max(required_partitions, shuffle_partitions), *keys)


def ensure_parallelism(rows: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, if most would be idle.

    A large input already has enough partitions and is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if 2 * rows.rdd.getNumPartitions() >= cores
        else rows.repartition(cores, *keys)
    )
