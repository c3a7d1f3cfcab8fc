"""Tests for source mixing with Pareto order sampling."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from stumpline.llm import queries
from stumpline.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    compute_source_targets,
    with_mix_copies,
)
from stumpline.sources.datasets import read_table_all_columns, create_local_df
from tests.llm.support import make_corpus, generate_prose
from tests.support import LARGE_DATA_CONF, row_multiset, configured, values

WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_cycle_by_code_point_with_null_last(spark):
    documents = make_corpus(
        spark, [(0, "", None, s) for s in ("b", None, "é", "B", "b", "", "🙂", "ﬁ")]
    )
    expected = [("", 1), ("B", 2), ("b", 3), ("é", 1), ("ﬁ", 2), ("🙂", 3), (None, 1)]
    assert values(assign_cyclic_weights(documents, [1, 2, 3])) == row_multiset(
        *expected
    )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    # "b" exceeds its cap only after the excess from "a" is redistributed.
    rows = [
        ("a", 10, 3.0),
        ("b", 100, 2.0),
        ("c", 590, 1.0),
        (None, 300, 1.0),
        ("d", 0, 1.0),
    ]
    sources = create_local_df(
        spark, rows, "source string, source_size long, weight double"
    )
    expected = row_multiset(("a", 30), ("b", 300), ("c", 335), (None, 335), ("d", 0))
    assert (
        values(compute_source_targets(sources, 1.0, 3), "source", "target") == expected
    )
    all_capped = row_multiset(*((source, 3 * size) for source, size, _ in rows))
    assert (
        values(compute_source_targets(sources, 5.0, 3), "source", "target")
        == all_capped
    )


def test_sample_has_fixed_size_and_expected_inclusion_probabilities(spark):
    documents = make_corpus(spark, [(n, "text", None, "a") for n in range(20_000)])
    importance = when(col("doc_id") % 2 == 0, 1.0).otherwise(3.0)
    weights = create_local_df(spark, [("a", 1.0)], WEIGHTS_SCHEMA)
    mixed = with_mix_copies(
        documents, weights, share=1.4, size=lit(1), importance=importance
    )
    copy_counts = Counter((row.doc_id % 2, row.copies) for row in mixed.collect())
    assert set(copy_counts) == {(0, 1), (0, 2), (1, 1), (1, 2)}
    assert copy_counts[0, 2] + copy_counts[1, 2] == 8000
    assert copy_counts[0, 2] == pytest.approx(2000, abs=130)


def test_mix_is_independent_of_partitioning(spark):
    sources = ["hot", "hot", "small", None, "hot", "unweighted"]
    documents = make_corpus(
        spark,
        [(n, generate_prose(n, 5 + n % 40), None, sources[n % 6]) for n in range(600)],
    )
    weights = create_local_df(
        spark, [("hot", 1.0), ("small", 9.0), (None, 2.0)], WEIGHTS_SCHEMA
    )
    baseline = values(mix_sources(documents, weights), "doc_id", "source")
    with configured(spark, LARGE_DATA_CONF):
        assert (
            values(mix_sources(documents.repartition(5), weights), "doc_id", "source")
            == baseline
        )
    copy_counts = {(source, count) for (_, source), count in baseline.items()}
    assert copy_counts - {(None, 1), (None, 3)} == {("hot", 1), ("small", 3), (None, 2)}


def test_source_sizes_are_within_half_a_document_of_targets_on_sample_data(
    spark, sample_dir
):
    documents = read_table_all_columns(spark, sample_dir, "documents")
    mixed = queries.source_mix(spark, sample_dir).join(documents, "doc_id").toPandas()
    sources = mixed.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert ((sources["taken"] - sources["target"]).abs() <= sources["size"] / 2).all()
    assert sources["target"].sum() == pytest.approx(mixed["size"].sum())
    assert (mixed["taken"] <= 3 * mixed["size"]).all()
