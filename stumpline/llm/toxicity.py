"""Predict toxicity categories with a classifier chain (Read et al., 2011).

Each category has a linear model over a text's terms and the probabilities of the preceding
categories. Training uses out-of-fold predictions for those probabilities, so later models weight
them according to how well they generalise to unseen text.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    from_json,
    greatest,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    sort_array,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from stumpline.llm.columns import let, temp_column_name, text_or_empty
from stumpline.llm.examples import sample_labelled_examples
from stumpline.llm.logistic import Feature, LinearModel, fit_nonnegative_logistic
from stumpline.sources.workspace import materialised

# Typical English words for each category, used to derive weak labels from a binary toxicity label.
SEED_WORDS = {
    "threat": ("die", "hang", "hurt", "kill", "murder", "shoot", "stab"),
    "profanity": ("asshole", "bastard", "bitch", "crap", "damn", "fuck", "shit"),
    "insult": ("clown", "dumb", "fool", "idiot", "jerk", "loser", "moron", "stupid"),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}

# Word prefixes of these lengths are also terms, so that inflections and compounds match.
_STEM_LENGTHS = (4, 5, 6, 7)
# G-test critical value, exceeded by chance for about one term in 10,000.
_MIN_ASSOCIATION = 14.0


@dataclass(frozen=True)
class ToxicityChain:
    """Per-category ``models`` in chain order. Features are the ``terms``, then earlier scores."""

    terms: list[str]
    models: dict[str, LinearModel]


def fit_toxicity_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    seed_words: Mapping[str, Collection[str]] = SEED_WORDS,
    max_examples: int = 30_000,
    max_terms: int = 4000,
    num_folds: int = 4,
    penalty: float = 0.02,
) -> ToxicityChain:
    """Train on at most ``max_examples`` documents that have 0/1 labels for all ``categories``.

    The chain starts with one weakly labelled category per entry of ``seed_words``. An example is
    positive for it if it is positive for the last labelled category and contains a seed word.

    Spark counts the terms and selects the ``max_terms`` most strongly associated with a labelled
    category. The models are then fitted on the presence of those terms. If no terms qualify, each
    model predicts its category's base rate, or 0.5 if there are no examples.
    """
    words = array_distinct(_extract_words())
    examples = materialised(
        sample_labelled_examples(documents, labels, categories, words, max_examples)
    )
    terms = _select_predictive_terms(examples, categories, max_terms)

    weak_labels = [
        col(categories[-1]) & arrays_overlap("features", lit(sorted(seeds)))
        for seeds in seed_words.values()
    ]
    grouped_examples = (
        examples.groupBy(
            pmod(F.hash("doc_id"), lit(num_folds)).alias("fold"),
            array(*weak_labels, *categories).alias("truth"),
            _match_terms(col("features"), terms).alias("found"),
        )
        .count()
        .orderBy("fold", "truth", "found")
        .toArrow()
    )
    fold_ids = grouped_examples["fold"].to_numpy()
    sample_weights = grouped_examples["count"].to_numpy().astype(float)
    features = _build_term_features(grouped_examples["found"].combine_chunks(), terms)

    names, models = [*seed_words, *categories], {}
    for index, name in enumerate(names):
        targets = (
            pc.list_element(grouped_examples["truth"], index).to_numpy().astype(float)
        )
        models[name] = fit_nonnegative_logistic(
            features, targets, sample_weights, penalty
        )
        if name != names[-1]:
            features.append(
                Feature.dense(
                    predict_out_of_fold(
                        features, targets, sample_weights, fold_ids, penalty
                    )
                )
            )
    return ToxicityChain(terms, models)


def with_toxicity(
    documents: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Add a ``<category>_score`` probability for each category and an ``is_toxic`` flag.

    A text is toxic if its score for the last category exceeds ``threshold``. Texts with none of the
    chain's terms, including null and empty texts, get the lowest possible scores. Scoring uses
    only built-in functions and requires no shuffle.
    """
    terms_col = temp_column_name()
    # ``explode`` makes Spark evaluate the term matching once instead of once per category.
    scored = documents.withColumn(
        terms_col, explode_outer(array(_match_terms(_extract_words(), chain.terms)))
    )
    score_cols = []
    for name, model in chain.models.items():
        term_weights, chain_weights = np.split(model.weights, [len(chain.terms)])
        weighted_scores = (
            col(column) * float(w)
            for column, w in zip(score_cols, chain_weights, strict=True)
        )
        log_odds = reduce(
            add,
            weighted_scores,
            _sum_term_weights(col(terms_col), chain.terms, term_weights) + model.bias,
        )
        score_cols.append(f"{name}_score")
        scored = scored.withColumn(score_cols[-1], 1 / (1 + exp(-log_odds)))
    return scored.withColumn("is_toxic", col(score_cols[-1]) > threshold).drop(
        terms_col
    )


def predict_out_of_fold(
    features: Sequence[Feature],
    targets: np.ndarray,
    sample_weights: np.ndarray,
    fold_ids: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Predict each example's probability with a model trained on the other folds."""
    predictions = np.zeros(len(targets))
    for fold_id in np.unique(fold_ids):
        is_held_out = fold_ids == fold_id
        model = fit_nonnegative_logistic(
            features, targets, sample_weights * ~is_held_out, penalty
        )
        predictions[is_held_out] = model.probabilities(features, len(targets))[
            is_held_out
        ]
    return predictions


def _build_term_features(
    matched_terms: pa.ListArray, terms: list[str]
) -> list[Feature]:
    """Build a sparse binary feature for each term, marking the examples that contain it."""
    term_indices = pc.index_in(
        matched_terms.flatten(), pa.array(terms, matched_terms.type.value_type)
    ).to_numpy()
    row_indices = pc.list_parent_indices(matched_terms).to_numpy()[
        np.argsort(term_indices, kind="stable")
    ]
    rows_by_term = np.split(
        row_indices, np.cumsum(np.bincount(term_indices, minlength=len(terms)))
    )[:-1]
    return [Feature(rows, np.ones(len(rows))) for rows in rows_by_term]


def _extract_words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(r"\p{L}+"), 0)


def _extract_terms(words: Column) -> Column:
    """Return the distinct words and their stems, marking each stem with a trailing hyphen."""

    def extract_stems(length: int) -> Column:
        longer_words = F.filter(words, lambda word: F.length(word) > length)
        return transform(
            longer_words, lambda word: concat(word.substr(1, length), lit("-"))
        )

    return array_distinct(concat(words, *map(extract_stems, _STEM_LENGTHS)))


def _match_terms(words: Column, terms: list[str]) -> Column:
    """Return the terms found in ``words``, stemming only words that share a prefix with a term."""
    prefix_length = min(_STEM_LENGTHS)
    prefixes = sorted({term[:prefix_length] for term in terms})
    candidates = F.filter(
        words, lambda word: word.substr(1, prefix_length).isin(prefixes)
    )
    return sort_array(
        F.filter(let(candidates, _extract_terms), lambda term: term.isin(terms))
    )


def _sum_term_weights(
    matched_terms: Column, terms: list[str], weights: np.ndarray
) -> Column:
    nonzero_weights = {
        term: weight
        for term, weight in zip(terms, weights.tolist(), strict=True)
        if weight
    }
    weight_map = from_json(lit(json.dumps(nonzero_weights)), "map<string,double>")
    return aggregate(
        matched_terms,
        lit(0.0),
        lambda acc, term: acc + zeroifnull(try_element_at(weight_map, term)),
    )


def _select_predictive_terms(
    examples: DataFrame, categories: Sequence[str], limit: int
) -> list[str]:
    """Select the terms with the strongest positive association with any category, by G-test."""
    count_exprs = [
        count("*").alias("_all"),
        *(count_if(name).alias(name) for name in categories),
    ]
    totals = examples.agg(*count_exprs).first()

    def compute_g_statistic(category: str) -> Column:
        expected = col("_all") * (totals[category] + 0.5) / (totals["_all"] + 1)
        positives = col(category)
        negatives = col("_all") - col(category)
        log_likelihood_ratio = positives * log(positives / expected) + zeroifnull(
            negatives * log(negatives / (col("_all") - expected))
        )
        return when(positives > expected, 2 * log_likelihood_ratio)

    max_g_statistic = greatest(lit(0.0), *map(compute_g_statistic, categories))
    top_terms = (
        examples.select(
            *categories, explode(_extract_terms(col("features"))).alias("term")
        )
        .groupBy("term")
        .agg(*count_exprs)
        .filter(max_g_statistic >= _MIN_ASSOCIATION)
        .orderBy(max_g_statistic.desc(), "term")
        .limit(limit)
    )
    return [row.term for row in top_terms.collect()]
