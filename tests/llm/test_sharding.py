"""Tests for sharding with histogram sort."""

from collections import defaultdict
from itertools import accumulate

import pyarrow.parquet as pq

from stumpline.llm import queries
from stumpline.llm.sharding import with_shards, write_shards
from tests.llm.support import make_corpus, generate_prose, make_corpus_from_texts
from tests.support import get_executed_plan, values


def shard_sizes(rows, num_shards):
    """Return each shard's size in bytes, asserting that its slots are contiguous from 0."""
    slots_by_shard = defaultdict(list)
    sizes = [0] * num_shards
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_boundaries_are_within_tolerance_despite_duplicate_skew(spark):
    documents = make_corpus_from_texts(
        spark, ["a copy" if n % 3 == 0 else f"t{n}" for n in range(30_000)]
    )
    sizes = shard_sizes(with_shards(documents, 8, range_bytes=5000).collect(), 8)
    target = sum(sizes) / 8
    assert all(
        abs(end - n * target) <= 0.001 * target
        for n, end in enumerate(accumulate(sizes), 1)
    )


def test_small_duplicate_groups_share_a_shard_regardless_of_partitioning(spark):
    documents = make_corpus_from_texts(spark, [f"t{n // 3}" for n in range(6000)])
    sharded = with_shards(documents, 4, tolerance=0.01)
    assert len(values(sharded, "text", "shard")) == 2000
    assert values(with_shards(documents.repartition(3), 4, tolerance=0.01)) == values(
        sharded
    )


def test_duplicate_groups_smaller_than_largest_document_share_a_shard_at_zero_tolerance(
    spark,
):
    documents = make_corpus_from_texts(
        spark, ["x" * 60, *(f"t{n // 10}" for n in range(500))]
    )
    assert len(values(with_shards(documents, 8, tolerance=0), "text", "shard")) == 51


def test_fewer_documents_than_shards(spark):
    rows = with_shards(make_corpus(spark, [(1, "é"), (1, "é"), (2, None)]), 8).collect()
    assert sorted(shard_sizes(rows, 8)) == [0] * 6 + [1, 6]


def test_written_files_are_in_slot_order(spark, tmp_path):
    documents = make_corpus_from_texts(
        spark, [generate_prose(n, 10) for n in range(300)]
    )
    write_shards(with_shards(documents, 2, range_bytes=2000), str(tmp_path / "shards"))
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))


def test_sample_data_is_sharded_evenly_with_one_shuffle(spark, sample_dir):
    manifest = queries.shard_manifest(spark, sample_dir)
    rows = manifest.collect()
    sizes = shard_sizes(rows, 8)
    assert max(sizes) - min(sizes) <= 2 * max(row.size for row in rows)
    assert get_executed_plan(manifest).count("Exchange") == 1
