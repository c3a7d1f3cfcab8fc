"""Sample labelled documents for classifier training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from stumpline.operators.ranking import top_n_per_group


def sampling_key() -> Column:
    """Hash ``doc_id`` to a deterministic key in [0, 1). The lowest keys are sampled first."""
    return shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53


def presample_filter(sample_size: int, id_count: Column) -> Column:
    """Return a predicate that keeps about ``2 * sample_size`` out of ``id_count`` ids.

    Pre-filtering leaves few rows to sort for an exact limit, regardless of the partition count.
    """
    return sampling_key() * id_count < 2 * sample_size + 10


def sample_labelled_examples(
    documents: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    features: Column,
    max_examples: int,
) -> DataFrame:
    """Sample at most ``max_examples`` rows with ``doc_id``, the ``label_cols`` and ``features``.

    Labels are sampled by a hash of ``doc_id`` for reproducibility, and only the sample is
    broadcast. Label rows containing nulls are dropped, and duplicate labels for an id resolve to
    the maximum. Each id yields at most one example, even if several documents share it.
    """
    valid_labels = labels.select(
        "doc_id", *(col(name).cast("int") for name in label_cols)
    ).dropna()
    id_count = valid_labels.agg(approx_count_distinct("doc_id")).first()[0]
    sampled_labels = (
        valid_labels.filter(presample_filter(max_examples, lit(id_count)))
        .groupBy("doc_id")
        .agg(*((F.max(name) > 0).alias(name) for name in label_cols))
        .orderBy(sampling_key(), "doc_id")
        .limit(max_examples)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", *label_cols, features.alias("features"))
    )
    return top_n_per_group(examples, ["doc_id"], ["features"], 1).drop("position")
