"""Tests for the quality classifier and quality rules."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from stumpline.llm import queries
from stumpline.llm.examples import sample_labelled_examples
from stumpline.llm.quality_classifier import (
    fit_discriminant,
    fit_quality_model,
    with_quality,
)
from stumpline.llm.quality_rules import Rule, with_rule_verdict
from stumpline.sources.datasets import (
    read_table_all_columns,
    create_local_df,
    write_table,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_low_quality_text,
    generate_prose,
    run_duckdb_query,
    make_corpus_from_texts,
)
from tests.support import row_multiset, get_executed_plan, get_sql_spec, values

LABELS_SCHEMA = "doc_id long, quality int"


def test_discriminant_matches_gaussian_posterior():
    rng = np.random.default_rng(1)
    positives = rng.normal(0, 1, (30_000, 2))
    negatives = rng.normal(1, 2, (10_000, 2))
    model = fit_discriminant(
        np.vstack([positives, negatives]), np.arange(40_000) < 30_000, 0.0, 0.0
    )
    points = rng.normal(0, 2, (50, 2))

    def weighted_pdf(samples):
        deviations = points - samples.mean(axis=0)
        covariance = np.cov(samples.T)
        sq_distances = np.einsum(
            "ij,jk,ik->i", deviations, np.linalg.inv(covariance), deviations
        )
        return (
            len(samples)
            * np.exp(-sq_distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    expected = weighted_pdf(positives) / (
        weighted_pdf(positives) + weighted_pdf(negatives)
    )
    assert model.probabilities(points) == pytest.approx(expected, abs=1e-3)


def test_discriminant_fits_with_one_example_per_class():
    points = np.array([[0.0, 5.0], [1.0, 5.0]])
    pos_score, neg_score = fit_discriminant(
        points, np.array([True, False]), 0.05, 0.1
    ).probabilities(points)
    assert pos_score > 0.5 > neg_score


def test_classifier_detects_unseen_low_quality_text(spark):
    texts = [
        (
            generate_low_quality_text(n, 60 + n)
            if n % 4 == 0
            else generate_prose(n, 60 + n)
        )
        for n in range(400)
    ]
    documents = make_corpus_from_texts(spark, [*texts, None, "", " \n"])
    labels = create_local_df(
        spark, [(n, int(n % 4 > 0)) for n in range(200)], LABELS_SCHEMA
    )
    scored = collect_by_doc_id(
        with_quality(documents, fit_quality_model(documents, labels))
    )
    assert all(scored[n].predicted == (n % 4 > 0) for n in range(200, 400))
    assert [scored[n].score for n in (400, 401, 402)] == [0, 0, 0]


@pytest.mark.parametrize(
    "labels, score", [([], 1), ([(0, 1), (1, None)], 1), ([(0, 0)], 0)]
)
def test_classifier_without_both_classes_is_constant(spark, labels, score):
    documents = make_corpus_from_texts(
        spark, [generate_prose(1), generate_low_quality_text(1)]
    )
    model = fit_quality_model(documents, create_local_df(spark, labels, LABELS_SCHEMA))
    assert values(with_quality(documents, model), "score") == row_multiset(
        (score,), (score,)
    )


def test_sampled_examples_are_limited_and_deduplicated(spark):
    documents = make_corpus_from_texts(spark, map(str, range(500)))
    labels = create_local_df(
        spark, [(n, q) for n in range(500) for q in (0, 1, None)], LABELS_SCHEMA
    )
    duplicated = documents.union(documents)
    examples = sample_labelled_examples(
        duplicated, labels, ["quality"], col("text"), 40
    ).collect()
    assert len({row.doc_id for row in examples}) == len(examples) == 40
    assert all(row.quality and row.features == str(row.doc_id) for row in examples)


def test_classifier_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = read_table_all_columns(spark, sample_dir, "labels")
    held_out = (
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert held_out.selectExpr("avg(int(predicted = quality))").first()[0] > 0.97


def test_rule_counts_match_hand_computed_values(spark):
    texts = ["a b c a b c d", "a a a a", "a a a", "#x y\n\n#x y\n \n#x y \né <b>"]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert values(
        with_rule_verdict(make_corpus_from_texts(spark, texts)), *columns
    ) == row_multiset(
        (0, 7, 7, 0, 0, 6), (1, 4, 4, 0, 0, 4), (2, 3, 3, 0, 0, 0), (3, 7, 14, 5, 1, 6)
    )


def test_rule_bounds_are_inclusive(spark):
    rules = [Rule("symbols", "n_symbols", per="n_words", least=25, most=50)]
    documents = make_corpus_from_texts(spark, ["# a b c d", "# a b c", "# a", "## a b"])
    verdicts = collect_by_doc_id(with_rule_verdict(documents, rules))
    assert [verdicts[n].failed_rules for n in range(4)] == [
        ["symbols"],
        [],
        [],
        ["symbols"],
    ]


def test_rules_avoid_python_udfs_and_shuffles_and_tokenize_once(spark, sample_dir):
    valid_df = with_rule_verdict(
        read_table_all_columns(spark, sample_dir, "documents")
    ).filter("kept")
    plan = get_executed_plan(valid_df.select("n_words"))
    assert "Exchange" not in plan and "Python" not in plan
    # One regex extracts the words and the other extracts the symbols.
    assert plan.count("regexp_extract_all") == 2


def test_rule_verdicts_match_sql_spec(spark, sample_dir, tmp_path):
    multiline_texts = [
        "\n".join(f"- {generate_prose(n, 9)}..." for n in range(20)),
        f"{generate_prose(1, 40)}\n" * 2,
    ]
    edge_cases = make_corpus_from_texts(
        spark, EDGE_CASE_TEXTS + multiline_texts
    ).selectExpr("-1 - doc_id AS doc_id", "text")
    documents = edge_cases.union(
        read_table_all_columns(spark, sample_dir, "documents").select("doc_id", "text")
    )
    write_table(documents, str(tmp_path), "documents")
    verdicts = sorted(map(tuple, queries.rule_verdicts(spark, str(tmp_path)).collect()))
    assert verdicts == run_duckdb_query(
        get_sql_spec(queries.rule_verdicts), documents=documents
    )
