"""Shuffle documents into shards of equal byte size using histogram sort (Kale and Krishnan, 1993).

Documents are ordered by text hash, then by id hash. Instead of estimating range boundaries from a
sample, the algorithm counts the exact bytes below each candidate key and refines the candidates
until every boundary is within tolerance. The texts are then shuffled only once.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    floor,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from stumpline.llm.batches import sizes_to_offsets
from stumpline.llm.columns import temp_column_name, text_or_empty
from stumpline.sources.workspace import materialised

_TEXT_BITS, _ID_BITS = 40, 22
_KEY_END = 1 << (_TEXT_BITS + _ID_BITS)
# Boundaries within a shard only balance task load, so they may be off by this fraction of a range.
_INNER_TOLERANCE = 0.2


@dataclass(frozen=True)
class KeyHistogram:
    """Non-empty key buckets between probes. The cumulative counts end with the grand total."""

    lowest: np.ndarray
    highest: np.ndarray
    bytes_below: np.ndarray
    rows_below: np.ndarray
    largest_document: int

    def can_part(self) -> np.ndarray:
        """Return a mask of the buckets that can be split.

        These hold either distinct texts, or duplicates with distinct keys whose combined size
        exceeds that of the largest document.
        """
        differing_bits = self.lowest ^ self.highest
        is_oversized = np.diff(self.bytes_below) > self.largest_document
        return (differing_bits >> _ID_BITS > 0) | (is_oversized & (differing_bits > 0))


def with_shards(
    documents: DataFrame,
    n_shards: int,
    tolerance: float = 0.001,
    range_bytes: int = 64 << 20,
) -> DataFrame:
    """Add ``size`` (the text's UTF-8 byte length plus 1) and zero-based ``shard`` and ``slot``.

    Every shard boundary is within ``tolerance`` times the shard size of its ideal position, or as
    close as document boundaries allow. Duplicate texts get adjacent slots. They are only split if
    the tolerance requires it and their combined size exceeds that of the largest document, and
    never if they also share an id. With fewer documents than shards, some shards are empty.

    Shards are subdivided into ranges of about ``range_bytes``, so no task sorts a whole shard.
    Each output partition holds one range, ordered by slot.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    size = octet_length(text_or_empty()).cast("long") + 1
    keys = materialised(documents.select(_sort_key().alias("key"), size.alias("size")))
    histogram = _compute_histogram(keys, _probes_between(0, _KEY_END - 1, n_shards))
    total_bytes = int(histogram.bytes_below[-1])

    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    ranges_per_shard = math.ceil(max(total_bytes / range_bytes, parallelism) / n_shards)
    range_ids = np.arange(n_shards * ranges_per_shard)
    max_error = (
        np.where(
            range_ids % ranges_per_shard, _INNER_TOLERANCE / ranges_per_shard, tolerance
        )
        * total_bytes
        / n_shards
    )
    splitters, rows_below = _find_splitters(
        keys, histogram, range_ids * (total_bytes / len(range_ids)), max_error
    )
    first_slots = rows_below - rows_below[range_ids - range_ids % ranges_per_shard]

    @arrow_udf("number int, first_slot long")
    def assign_range(key: pa.Array) -> pa.Array:
        range_id = np.searchsorted(splitters[1:], key.to_numpy(), "right").astype(
            np.int32
        )
        return pa.StructArray.from_arrays(
            [range_id, first_slots[range_id]], ["number", "first_slot"]
        )

    key_col, range_col, first_slot_col = (temp_column_name() for _ in range(3))
    assignment = assign_range(key_col)
    position = row_number().over(
        Window.partitionBy(range_col).orderBy(key_col, "doc_id")
    )
    shard = floor(col(range_col) / ranges_per_shard).cast("int")
    return (
        documents.withColumn(key_col, _sort_key())
        .withColumns(
            {range_col: assignment["number"], first_slot_col: assignment["first_slot"]}
        )
        .repartitionById(len(range_ids), range_col)
        .withColumns(
            {"size": size, "shard": shard, "slot": col(first_slot_col) + position - 1}
        )
        .drop(key_col, range_col, first_slot_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`with_shards` to new ``shard=<n>`` partition directories.

    Reading a shard's files in filename order returns its rows in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _sort_key() -> Column:
    text_hash = shiftrightunsigned(xxhash64(text_or_empty()), 64 - _TEXT_BITS)
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 64 - _ID_BITS)
    return shiftleft(text_hash, _ID_BITS) + id_hash


def _find_splitters(
    keys: DataFrame, histogram: KeyHistogram, targets: np.ndarray, max_error: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a splitter key near each target byte offset and the row count below that key."""
    if len(histogram.lowest) == 0:
        return np.zeros(len(targets), np.int64), np.zeros(len(targets), np.int64)
    while True:
        min_keys, max_keys, offsets = (
            histogram.lowest,
            histogram.highest,
            histogram.bytes_below,
        )
        buckets = np.searchsorted(offsets, targets, "right") - 1
        nearest = buckets + (
            offsets[buckets + 1] - targets < targets - offsets[buckets]
        )
        needs_split = (
            np.abs(offsets[nearest] - targets) > max_error
        ) & histogram.can_part()[buckets]
        if not needs_split.any():
            return np.append(min_keys, _KEY_END)[nearest], histogram.rows_below[nearest]
        new_probes = (
            _probes_between(
                int(min_keys[bucket]), int(max_keys[bucket]), int(n_targets)
            )
            for bucket, n_targets in zip(
                *np.unique(buckets[needs_split], return_counts=True), strict=True
            )
        )
        histogram = _compute_histogram(
            keys,
            np.concatenate([min_keys[buckets], max_keys[buckets] + 1, *new_probes]),
        )


def _probes_between(min_key: int, max_key: int, n_targets: int) -> np.ndarray:
    """Return evenly spaced probe keys.

    Probes are multiples of a power of two, so they split on the text hash before the id hash.
    """
    n_probes = max(128, 4 * n_targets)
    step = 1 << max(0, ((max_key - min_key) // n_probes).bit_length() - 1)
    return np.arange(min_key // step + 1, max_key // step + 1, dtype=np.int64) * step


def _compute_histogram(keys: DataFrame, probes: np.ndarray) -> KeyHistogram:
    """Aggregate byte and row counts by bucket. The number of probes bounds the result size."""
    probes = np.unique(probes)

    @arrow_udf("long")
    def assign_bucket(key: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(probes, key.to_numpy(), "right"))

    bucket_stats = (
        keys.groupBy(assign_bucket("key").alias("cell"))
        .agg(F.min("key"), F.max("key"), F.sum("size"), count("*"), F.max("size"))
        .toArrow()
        .sort_by("cell")
    )
    _, min_keys, max_keys, sizes, row_counts, max_sizes = (
        column.to_numpy() for column in bucket_stats.columns
    )
    return KeyHistogram(
        min_keys,
        max_keys,
        sizes_to_offsets(sizes),
        sizes_to_offsets(row_counts),
        max_sizes.max(initial=0),
    )
