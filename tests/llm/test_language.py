"""Tests for cross-parsing and language identification."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from stumpline.llm import queries
from stumpline.llm.batches import sizes_to_offsets
from stumpline.llm.language import drop_unidentified, fit_language_model, with_language
from stumpline.llm.suffix_automaton import PhraseParser, SuffixAutomaton
from stumpline.sources.datasets import read_table_all_columns
from tests.llm.support import (
    LANGUAGES,
    collect_by_doc_id,
    make_corpus,
    generate_prose,
    make_corpus_from_texts,
)
from tests.support import row_multiset, values


def count_phrases_brute_force(sample, text):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


def assert_parse_matches_brute_force(sample, texts):
    stream = np.frombuffer("".join(text + "\n" for text in texts).encode(), np.uint8)
    offsets = sizes_to_offsets(np.array([len(text) + 1 for text in texts]))
    counts = PhraseParser(SuffixAutomaton.of(sample.encode())).phrase_counts(
        stream, offsets
    )
    assert counts.tolist() == [
        count_phrases_brute_force(sample, text) for text in texts
    ]


@settings(deadline=None)
@given(
    st.text("abc", max_size=60),
    st.lists(st.text("abcd"), min_size=1),
    st.integers(1, 400),
)
def test_phrases_are_the_longest_matches(sample, texts, repeats):
    assert_parse_matches_brute_force(sample, [*texts, texts[0] * repeats, *texts])


def test_parse_is_exact_when_phrase_boundaries_never_synchronise():
    assert_parse_matches_brute_force("a" * 7, ["a" * 20_000, "ab" * 3000])


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"en": 200, "de": 20, "es": 3}
    labelled = [
        (generate_prose(n, 100, lang), lang)
        for lang in doc_counts
        for n in range(doc_counts[lang])
    ]
    invalid = [
        ("123", "digits"),
        (None, "nothing"),
        (generate_prose(0, 100, "es"), None),
    ]
    return fit_language_model(
        make_corpus(spark, [(n, *r) for n, r in enumerate(labelled + invalid)])
    )


def test_identifies_languages_despite_class_imbalance(spark, model):
    test_rows = [
        (n, generate_prose(-n - 1, 30, lang), lang)
        for lang in LANGUAGES
        for n in range(30)
    ]
    predictions = with_language(make_corpus(spark, test_rows), model).collect()
    assert sorted(model.automata) == ["de", "en", "es"]
    assert all(
        row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in predictions
    )


def test_drops_texts_without_letters_or_in_unknown_languages(spark, model):
    texts = [None, "", "12 -- ́", "Это совсем другой язык", generate_prose(-1).upper()]
    documents = make_corpus_from_texts(spark, texts)
    predictions = collect_by_doc_id(with_language(documents, model))
    assert [predictions[n][-2:] for n in range(3)] == [("und", 0.0)] * 3
    assert predictions[3].lang_pred in LANGUAGES and predictions[3].score < 0.01
    assert values(drop_unidentified(documents, model), "doc_id") == row_multiset((4,))


def test_prediction_uses_full_text_of_long_documents(spark, model):
    text = (
        generate_prose(1, 20_000, "en") + (" " + generate_prose(1, 20_000, "de")) * 20
    )
    assert (
        with_language(make_corpus_from_texts(spark, [text]), model).first().lang_pred
        == "de"
    )


def test_model_without_labels_predicts_undetermined_and_drops_nothing(spark):
    documents = make_corpus_from_texts(spark, [generate_prose(1)])
    model = fit_language_model(documents)
    assert values(
        with_language(documents, model), "lang_pred", "score"
    ) == row_multiset(("und", 0))
    assert values(drop_unidentified(documents, model)) == values(documents)


def test_handles_more_languages_than_parser_cache_size(spark):
    def caesar_shift(text, offset):
        return text.lower().translate(
            {97 + n: 97 + (n + offset) % 26 for n in range(26)}
        )

    train_df = make_corpus(
        spark,
        [(n, caesar_shift(generate_prose(n, 400), n), f"shift{n}") for n in range(9)],
    )
    test_df = make_corpus(
        spark, [(n, caesar_shift(generate_prose(-1), n), f"shift{n}") for n in range(9)]
    )
    predictions = with_language(test_df, fit_language_model(train_df))
    assert values(predictions, "doc_id", "lang_pred") == values(
        test_df, "doc_id", "lang"
    )


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(
            make_corpus(spark, [(n, "x", str(n)) for n in range(3)]), max_languages=2
        )


def test_model_is_accurate_on_held_out_documents(spark, sample_dir):
    documents = read_table_all_columns(spark, sample_dir, "documents")
    held_out = (
        queries.languages(spark, sample_dir)
        .filter("held_out")
        .join(documents, "doc_id")
    )
    assert (
        held_out.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.98
    )
