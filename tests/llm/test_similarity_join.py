"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stumpline.llm import queries, similarity_join
from stumpline.llm.minhash import MinHashScheme, min_required_matches
from stumpline.llm.similarity_join import drop_near_duplicates, jaccard_join
from stumpline.sources.datasets import read_table_all_columns
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, generate_prose
from tests.support import LARGE_DATA_CONF, row_multiset, configured, values


def all_pairs_join(rows):
    def extract_shingles(text):
        words = (text or "").lower().encode().split()
        return (
            {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
            if words
            else set()
        )

    shingles = [extract_shingles(text) for _, text in rows]
    degrees = [0] * len(rows)
    components = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    ids = [{rows[member][0] for member in members} - {None} for members in components]
    return row_multiset(
        *((row[0], min(ids[n], default=None), degrees[n]) for n, row in enumerate(rows))
    )


def mutate_text(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


@pytest.fixture(scope="module")
def rows():
    cluster = [mutate_text(generate_prose(0, 150), 1 + n % 4, n) for n in range(90)]
    chain = [numbered_words(8 * n, 8 * n + 104) for n in range(25)]
    # Sharing 80 of 100 shingles exactly meets the similarity threshold; 79 does not.
    borderline = list(map(numbered_words, [500, 500, 700, 700], [604, 584, 804, 783]))
    boilerplate = [
        generate_prose(1, 80) + " " + generate_prose(n, 25) for n in range(2, 40)
    ]
    duplicates = [
        generate_prose(50),
        generate_prose(50).upper(),
        generate_prose(50).replace(" ", " \t"),
        "one",
        cluster[0],
        "",
    ]
    texts = cluster + chain + borderline + boilerplate + duplicates + EDGE_CASE_TEXTS
    random.Random(1).shuffle(texts)
    id_edge_cases = [
        (None, chain[3]),
        (None, generate_prose(60)),
        (0, generate_prose(61)),
        *[(999, generate_prose(62))] * 3,
    ]
    return [*enumerate(texts), *id_edge_cases]


def test_join_finds_all_similar_pairs_when_buckets_are_split_into_blocks(spark, rows):
    small_batch_conf = {
        **LARGE_DATA_CONF,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "11",
    }
    with configured(spark, small_batch_conf):
        assert values(
            jaccard_join(make_corpus(spark, rows), block_rows=16)
        ) == all_pairs_join(rows)


@pytest.fixture(scope="module")
def overlapping_crowds():
    """Build two overlapping clusters with texts near the centre, at the threshold and beyond it."""
    original = generate_prose(0, 400)
    centres = original, mutate_text(original, 6, -1)
    texts = [mutate_text(centres[n % 2], 1 + n % 11, n) for n in range(220)]
    return list(enumerate([*texts, *texts[:9], *centres]))


@pytest.fixture
def sent(monkeypatch):
    """Capture the DataFrames passed to ``_by_tile``."""
    captured_dfs = []
    original_by_tile = similarity_join._by_tile

    def spy_by_tile(tiles):
        captured_dfs.append(tiles)
        return original_by_tile(tiles)

    monkeypatch.setattr(similarity_join, "_by_tile", spy_by_tile)
    return captured_dfs


def test_join_finds_all_similar_pairs_for_cliques_and_neighbours(
    spark, overlapping_crowds
):
    with configured(spark, LARGE_DATA_CONF):
        joined = jaccard_join(make_corpus(spark, overlapping_crowds), block_rows=16)
        assert values(joined) == all_pairs_join(overlapping_crowds)


def test_deduplication_preserves_components_without_counting_pairs(
    spark, overlapping_crowds
):
    # Each outlier is similar to one cluster member, and many are not similar to either centre.
    outliers = [
        (1000 + n, mutate_text(text, 7, 1000 + n))
        for n, text in overlapping_crowds[:44]
    ]
    rows = overlapping_crowds + outliers
    component_ids = {(component_id,) for _, component_id, _ in all_pairs_join(rows)}
    with configured(spark, LARGE_DATA_CONF):
        deduplicated = drop_near_duplicates(make_corpus(spark, rows), block_rows=16)
        assert len(component_ids) > 10 and values(
            deduplicated, "doc_id"
        ) == row_multiset(*component_ids)


def test_tile_row_count_is_linear_in_dense_cluster_size(spark, sent):
    original = numbered_words(0, 400)
    cluster_size = 3000
    texts = [f"{original} copy{n}" for n in range(cluster_size)] + [
        numbered_words(0, 340)
    ]
    joined = jaccard_join(make_corpus(spark, enumerate(texts)), block_rows=50)
    assert values(joined) == row_multiset(
        *((n, 0, cluster_size) for n in range(cluster_size + 1))
    )
    assert sent[0].count() < 1.1 * MinHashScheme().bands * cluster_size


def test_sparse_cluster_is_deduplicated_without_pairwise_comparison(spark, sent):
    original = numbered_words(0, 300)
    cluster_size = 2000
    texts = [original, *(mutate_text(original, 5, n) for n in range(cluster_size))]
    deduplicated = drop_near_duplicates(
        make_corpus(spark, enumerate(texts)), block_rows=50
    )
    assert values(deduplicated, "doc_id") == row_multiset((0,))
    assert sent[0].count() < cluster_size


def test_deduplication_keeps_one_document_per_component(spark, rows):
    valid_rows = [row for row in rows if row[0] not in (None, 0)]
    component_ids = {
        (component_id,) for _, component_id, _ in all_pairs_join(valid_rows)
    }
    assert values(
        drop_near_duplicates(make_corpus(spark, valid_rows)), "doc_id"
    ) == row_multiset(*component_ids)


def test_join_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = (
        read_table_all_columns(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert values(queries.similar_documents(spark, sample_dir)) == all_pairs_join(rows)


def test_empty_input_produces_empty_output(spark):
    assert jaccard_join(make_corpus(spark, [])).collect() == []


def test_pruning_threshold_matches_beta_posterior():
    grid = np.linspace(0, 1, 200_001)

    def posterior(matches, num_hashes):
        density = grid**matches * (1 - grid) ** (num_hashes - matches)
        return density[grid >= 0.8].sum() / density.sum()

    for num_hashes in (20, 60, 160):
        min_matches = min_required_matches(num_hashes, 0.8, 1e-6)
        assert (
            posterior(min_matches - 1, num_hashes)
            < 1e-6
            <= posterior(min_matches, num_hashes)
        )


def test_false_positive_band_collision_is_pruned():
    scheme = MinHashScheme()
    sketches = scheme.sketches(
        pa.array(
            [
                generate_prose(1, 300),
                mutate_text(generate_prose(1, 300), 3, 1),
                generate_prose(2),
            ]
        )
    )
    signatures = np.array(
        [np.frombuffer(s["signature"], np.uint16) for s in sketches.to_pylist()]
    )
    signatures[:, : scheme.band_width] = 0
    pairs = scheme.survivors(
        signatures.T, np.zeros(3, int), np.array([0, 0]), np.array([1, 2])
    )
    assert [side.tolist() for side in pairs] == [[0], [1]]
