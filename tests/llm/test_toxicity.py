"""Tests for the toxicity classifier chain. The abusive words are synthetic test data."""

import numpy as np
import pytest

from stumpline.llm import queries
from stumpline.llm.logistic import Feature, LinearModel, fit_nonnegative_logistic
from stumpline.llm.toxicity import (
    ToxicityChain,
    fit_toxicity_chain,
    predict_out_of_fold,
    with_toxicity,
)
from stumpline.sources.datasets import read_table_all_columns, create_local_df
from tests.llm.support import collect_by_doc_id, generate_prose, make_corpus_from_texts
from tests.support import get_executed_plan


def test_fit_recovers_label_rates_and_clamps_negative_weights():
    features = [
        Feature(np.array(row_indices), np.ones(2)) for row_indices in ([0, 1], [2, 3])
    ]
    labels = np.array([1.0, 0, 1, 0])
    counts = np.array([900.0, 100, 100, 900])
    model = fit_nonnegative_logistic(features, labels, counts, penalty=0.01)
    assert model.probabilities(features, 4) == pytest.approx(
        [0.9, 0.9, 0.1, 0.1], abs=0.01
    )
    assert model.weights[1] == 0


def test_out_of_fold_predictions_have_no_label_leakage():
    first_fold_feature = Feature(np.array([0]), np.ones(1))
    labels = np.array([1.0, 0, 0])
    counts = np.full(3, 50.0)
    fold_ids = np.array([0, 0, 1])
    assert (
        predict_out_of_fold([first_fold_feature], labels, counts, fold_ids, 0.01)[0]
        < 0.05
    )


def test_chain_uses_upstream_probabilities_as_features(spark):
    models = {
        "rude": LinearModel(-2, np.array([4])),
        "toxic": LinearModel(-3, np.array([1, 5])),
    }
    documents_df = make_corpus_from_texts(spark, ["a ZORKish one", None])
    scored_df = with_toxicity(documents_df, ToxicityChain(["zork-"], models))
    for row, has_term in zip(sorted(scored_df.collect()), (1, 0), strict=True):
        expected_rude_score = 1 / (1 + np.exp(2 - 4 * has_term))
        assert row.rude_score == pytest.approx(expected_rude_score)
        assert row.toxic_score == pytest.approx(
            1 / (1 + np.exp(3 - has_term - 5 * expected_rude_score))
        )
        assert row.is_toxic == bool(has_term)


def test_chain_learns_each_category_and_scores_full_text(spark):
    category_flags = [(n % 7 == 0, n % 11 == 0) for n in range(900)]
    texts = [
        f"{generate_prose(n, 40)} {'Blarg,' * rude} {generate_prose(-n, 40)} {('smash' + 'aeiou'[n % 5]) * violent}"
        for n, (rude, violent) in enumerate(category_flags)
    ]
    documents_df = make_corpus_from_texts(
        spark, [*texts, generate_prose(1, 50_000), generate_prose(1, 50_000) + " blarg"]
    )
    rows = [
        (
            n,
            int(category_flags[n][0]),
            int(category_flags[n][1]),
            int(any(category_flags[n])),
        )
        for n in range(600)
    ]
    labels_df = create_local_df(
        spark, rows, "doc_id long, rude int, violent int, toxic int"
    )
    chain = fit_toxicity_chain(
        documents_df, labels_df, ["rude", "violent", "toxic"], seed_words={}
    )
    scores_by_id = collect_by_doc_id(with_toxicity(documents_df, chain))
    for n in range(600, 900):
        assert (
            scores_by_id[n].rude_score > 0.5,
            scores_by_id[n].violent_score > 0.5,
        ) == category_flags[n]
        assert scores_by_id[n].is_toxic == any(category_flags[n])
    assert (scores_by_id[900].is_toxic, scores_by_id[901].is_toxic) == (False, True)
    assert chain.models["toxic"].weights[-2:].min() > 0


def test_scores_sample_documents_without_python_udfs(spark, sample_dir):
    scores_df = queries.toxicity_scores(spark, sample_dir)
    labelled_pdf = scores_df.join(
        read_table_all_columns(spark, sample_dir, "labels"), "doc_id"
    ).toPandas()
    flag_rate_by_label = labelled_pdf.groupby("toxic")["is_toxic"].mean()
    assert flag_rate_by_label[0] < 0.01 and flag_rate_by_label[1] > 0.7
    assert "Python" not in get_executed_plan(scores_df)
