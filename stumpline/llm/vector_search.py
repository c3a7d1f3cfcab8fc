"""Exact top-k maximum inner product search for any number of queries and vectors.

Queries and vectors are each hash-partitioned into blocks. For every pair of a query block and a
vector block (a tile), a task builds two cover trees and runs a dual-tree search. Each tile emits at
most ``k`` results per query, which Spark then merges. Neither side is broadcast.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from stumpline.functions import ColumnOrName
from stumpline.llm.cover_tree import CoverTree, find_top_k_candidates
from stumpline.operators.ranking import top_n_per_group
from stumpline.sources.workspace import materialised

_MATCH_SCHEMA = pa.schema(
    (name, pa.int64()) for name in ("query", "query_id", "vec_id", "score")
)
_TILE_KEY = ("query_block", "data_block")
_TASKS_PER_CORE = 16


def quantise(embedding: ColumnOrName, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. A query
    never matches its own id, and ties are broken by the smaller ``vec_id``. Rows with a null id,
    vector or component are dropped. Shorter vectors are zero-padded. Duplicate vectors count as
    separate matches, while duplicate queries are deduplicated. Raises an error if the vector norms
    are large enough for a score to overflow int64.
    """
    if k < 1:
        raise ValueError("At least one result per query must be asked for")
    queries = materialised(
        _filter_valid_vectors(queries, 1).withColumn(
            "query", monotonically_increasing_id()
        )
    )
    vectors = materialised(_filter_valid_vectors(vectors, k))
    block_counts = [
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, vectors)
    ]
    num_cores = queries.sparkSession.sparkContext.defaultParallelism

    def partition_by_tile(df: DataFrame, side: int) -> DataFrame:
        block = pmod(xxhash64("vec_id", "vector"), lit(block_counts[side])).cast("int")
        other_blocks = explode(sequence(lit(0), lit(block_counts[1 - side] - 1)))
        # Tiles are small but compute-heavy, so Spark must not coalesce these partitions.
        return (
            df.withColumn(_TILE_KEY[side], block)
            .withColumn(_TILE_KEY[1 - side], other_blocks)
            .repartition(
                min(2 * math.prod(block_counts), _TASKS_PER_CORE * num_cores),
                *_TILE_KEY,
            )
        )

    matches = (
        partition_by_tile(queries, 0)
        .groupBy(*_TILE_KEY)
        .cogroup(partition_by_tile(vectors, 1).groupBy(*_TILE_KEY))
        .applyInArrow(
            lambda query_block, data_block: _search_tile(query_block, data_block, k),
            ", ".join(f"{name} long" for name in _MATCH_SCHEMA.names),
        )
    )
    top_matches = top_n_per_group(
        matches, ["query"], [desc("score"), "vec_id"], k, out="rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame, max_copies: int) -> DataFrame:
    """Drop rows with nulls and cap duplicates at ``max_copies``, the most a result can include."""
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid = typed.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))
    return top_n_per_group(valid, ["vec_id", "vector"], ["vec_id"], max_copies).drop(
        "position"
    )


def _search_tile(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    if queries.num_rows == 0 or vectors.num_rows == 0:
        return _MATCH_SCHEMA.empty_table()
    query_ids, vec_ids = (table["vec_id"].to_numpy() for table in (queries, vectors))
    query_matrix, data_matrix = _to_matrices(queries["vector"], vectors["vector"])
    query_tree = CoverTree(query_matrix)
    data_tree = CoverTree(data_matrix)
    if query_tree.length.max() * data_tree.length.max() >= 2.0**63:
        raise OverflowError("These vectors' inner products may not fit in 64 bits")

    # Fetch extra candidates, since self-matches may rank in the top k and are filtered out below.
    max_self_matches = np.unique(
        vec_ids[np.isin(vec_ids, query_ids)], return_counts=True
    )[1].max(initial=0)
    query_keys = queries["query"].to_numpy()
    batches = []
    for query_idx, vector_idx in find_top_k_candidates(
        query_tree, data_tree, k + max_self_matches
    ):
        ids_differ = query_ids[query_idx] != vec_ids[vector_idx]
        query_idx = query_idx[ids_differ]
        vector_idx = vector_idx[ids_differ]
        scores = _exact_scores(query_matrix, query_idx, data_matrix, vector_idx)
        order = np.lexsort((vec_ids[vector_idx], -scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[ranks < k]
        columns = [
            query_keys[query_idx[top_k]],
            query_ids[query_idx[top_k]],
            vec_ids[vector_idx[top_k]],
            scores[top_k],
        ]
        batches.append(pa.record_batch(columns, schema=_MATCH_SCHEMA))
    return pa.Table.from_batches(batches, _MATCH_SCHEMA).combine_chunks()


def _exact_scores(
    query_matrix: np.ndarray,
    query_idx: np.ndarray,
    data_matrix: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    """Compute each pair's inner product in integer arithmetic, reading each vector only once."""
    rows, row_inverse = np.unique(query_idx, return_inverse=True)
    columns, column_inverse = np.unique(vector_idx, return_inverse=True)
    return (query_matrix[rows] @ data_matrix[columns].T)[row_inverse, column_inverse]


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to the same width."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(sizes.max() for sizes in lengths)
    matrices = [np.zeros((len(sizes), width), np.int64) for sizes in lengths]
    for matrix, sizes, column in zip(matrices, lengths, columns, strict=True):
        matrix[np.arange(width) < sizes[:, None]] = pc.list_flatten(column).to_numpy()
    return matrices
