"""Executor-side candidate pruning and verification for the similarity join.

Texts that share an LSH band form a bucket. Large buckets are split into blocks, and a *tile* pairs
a block with itself or with another block. Candidate pairs are materialised only here, a bounded
number at a time: a task emits at most one row per text and tile.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from stumpline.llm.batches import (
    BATCH_BYTES,
    iter_bounded_slices,
    flatten_strings,
    sizes_to_offsets,
    concat_ranges,
)
from stumpline.llm.minhash import MinHashScheme

# Input partitions are sorted by these columns and then by ``block``.
TILE_KEY = ("band", "bucket", "low_block", "high_block")
LINKS_SCHEMA = "node long, links long, leader long"

_PAIRS_PER_BATCH = 1 << 15
_MAX_MATRIX_CELLS = 1 << 22


def keep_promising(
    batches: Iterator[pa.RecordBatch], scheme: MinHashScheme
) -> Iterator[pa.RecordBatch]:
    """Keep the rows that still have a candidate pair in their tile after pruning."""
    for batch in _rebatch_by_tile(batches):
        is_candidate = np.zeros(batch.num_rows, bool)
        for left, right in _iter_candidate_pairs(batch, scheme):
            is_candidate[left] = is_candidate[right] = True
        yield batch.filter(is_candidate)


def verified_links(
    batches: Iterator[pa.RecordBatch], scheme: MinHashScheme
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs by computing the exact Jaccard similarity of their ``text``.

    For each linked ``node``, ``links`` is the number of documents it matches in the tile, and
    ``leader`` is the representative node of its connected component within that tile.
    """
    for batch in _rebatch_by_tile(batches):
        tile_offsets = _tile_offsets(batch)
        text_offsets = flatten_strings(batch["text"])[1]
        for chunk in iter_bounded_slices(
            np.diff(text_offsets[tile_offsets]), BATCH_BYTES
        ):
            offsets = tile_offsets[chunk.start : chunk.stop + 1]
            yield _find_links_in_tiles(
                batch[offsets[0] : offsets[-1]], offsets - offsets[0], scheme
            )


def _find_links_in_tiles(
    batch: pa.RecordBatch, tile_offsets: np.ndarray, scheme: MinHashScheme
) -> pa.RecordBatch:
    shingle_sets = scheme.shingle_sets(batch["text"])
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    copies = batch["copies"].to_numpy()
    link_counts = np.zeros(len(shingle_sets), np.int64)
    roots = np.arange(len(shingle_sets))
    for start, stop in zip(tile_offsets[:-1], tile_offsets[1:], strict=True):
        pairs = zip(*_iter_candidate_pairs(batch[start:stop], scheme), strict=True)
        left, right = map(np.concatenate, pairs)
        intersection = _intersection_sizes(shingle_sets[start:stop], left, right)
        union = sizes[start + left] + sizes[start + right] - intersection
        is_linked = intersection / union >= scheme.threshold
        left, right = left[is_linked], right[is_linked]
        np.add.at(link_counts, start + left, copies[start + right])
        np.add.at(link_counts, start + right, copies[start + left])
        roots[start:stop] = start + _label_components(stop - start, left, right)
    nodes = batch["node"].to_numpy()
    result = pa.record_batch(
        {"node": nodes, "links": link_counts, "leader": nodes[roots]}
    )
    return result.filter(link_counts > 0)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = _tile_offsets(combined)[-2]
        if last_tile_start:
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    keys = np.stack([batch[name].to_numpy() for name in TILE_KEY])
    boundaries = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
    return np.concatenate([[0], boundaries, [batch.num_rows]])


def _iter_candidate_pairs(
    batch: pa.RecordBatch, scheme: MinHashScheme
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each row of a tile's low block with later rows of its high block, pruning by signature.

    Pairs within the same ``clique`` are skipped because their links have already been counted.
    """
    tile_offsets = _tile_offsets(batch)
    block, low_block, high_block = (
        batch[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    high_block_sizes = np.diff(sizes_to_offsets(block == high_block)[tile_offsets])
    tile_ends = np.repeat(tile_offsets[1:], np.diff(tile_offsets))
    row_indices = np.arange(batch.num_rows)
    right_starts = np.maximum(
        row_indices + 1, tile_ends - np.repeat(high_block_sizes, np.diff(tile_offsets))
    )
    pair_counts = np.where(block == low_block, tile_ends - right_starts, 0)

    hash_values = (
        flatten_strings(batch["signature"])[0]
        .view(np.uint16)
        .reshape(batch.num_rows, -1)
    )
    signatures = np.ascontiguousarray(hash_values.T)
    bands = batch["band"].to_numpy()
    cliques = batch["clique"].to_numpy()
    for chunk in iter_bounded_slices(pair_counts, _PAIRS_PER_BATCH):
        left = np.repeat(row_indices[chunk], pair_counts[chunk])
        right = concat_ranges(right_starts[chunk], pair_counts[chunk])
        is_cross_clique = cliques[left] != cliques[right]
        yield scheme.survivors(
            signatures, bands, left[is_cross_clique], right[is_cross_clique]
        )


def _intersection_sizes(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's intersection size as a dot product of set-by-shingle matrix rows."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles, kind="stable")
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingle_set) for shingle_set in shingle_sets]
    )[order]
    is_duplicate = np.append(False, np.diff(shingles[order]) == 0)
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    num_columns = columns.max(initial=-1) + 1
    chunk_width = max(1, _MAX_MATRIX_CELLS // len(shingle_sets))
    sizes = np.zeros(len(left), np.int64)
    for start in range(0, num_columns, chunk_width):
        cells = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        matrix = np.zeros(
            (len(shingle_sets), min(chunk_width, num_columns - start)), np.float32
        )
        matrix[set_indices[cells], columns[cells] - start] = 1
        sizes += (matrix @ matrix.T)[left, right].astype(np.int64)
    return sizes


def _label_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest index in its connected component."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        left, right = labels[left], labels[right]
        left, right = left[left != right], right[left != right]
    return labels
