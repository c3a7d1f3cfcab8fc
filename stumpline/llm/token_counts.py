"""Count tokens at every prefix once, then answer truncation and budget questions by look-up.

The counts are an ordinary array column. They can be stored with the documents, and the questions
are built-in expressions that need neither Python nor the tokenizer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count_if,
    explode,
    get,
    least,
    left,
    lit,
    size,
    transform,
    when,
)

from stumpline.llm.batches import apply_text_udf
from stumpline.llm.prefix_tokens import load_prefix_counter


def with_prefix_tokens(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``prefix_tokens`` and ``n_tokens``, by the tokenizer file at the given path.

    Element ``i`` of ``prefix_tokens``, from 1, is the number of tokens that the text would have if
    it ended after ``i`` characters. That number can fall, as a whole word is often cheaper than its
    beginning. Special strings count as one token each, and none are added. Null and empty texts
    have no prefixes and 0 tokens. Nothing is shuffled.

    The tokenizer is byte-level or marks the ends of words. The latter kind composes its input, so
    in a word that isn't in composed form (NFC), it counts a letter together with its accents.
    """
    counts = apply_text_udf(load_prefix_counter(tokenizer), "array<int>")
    counted = documents.withColumn("prefix_tokens", counts)
    return counted.withColumn("n_tokens", tokens_in_prefix(size("prefix_tokens")))


def tokens_in_prefix(characters: Column | int) -> Column:
    """The tokens in the first so many characters, or in the whole text if it is shorter."""
    end = least(lit(characters), size("prefix_tokens")).cast("int")
    return coalesce(get("prefix_tokens", end - 1), lit(0)).cast("long")


def longest_prefix_length(budget: Column | int) -> Column:
    """The number of characters in the longest prefix with at most ``budget`` tokens."""
    fitting = transform(
        "prefix_tokens", lambda count, index: when(count <= budget, index + 1)
    )
    return coalesce(array_max(fitting), lit(0))


def truncate_to_budget(counted: DataFrame, budget: Column | int) -> DataFrame:
    """Cut the result of :func:`with_prefix_tokens` down to at most ``budget`` tokens per text."""
    kept = counted.withColumn(
        "prefix_tokens", F.slice("prefix_tokens", 1, longest_prefix_length(budget))
    )
    characters = size("prefix_tokens")
    return kept.withColumns(
        {"text": left("text", characters), "n_tokens": tokens_in_prefix(characters)}
    )


def budget_report(counted: DataFrame, budgets: list[int]) -> DataFrame:
    """For each per-text ``budget``: the documents it would cut, and what would remain of all."""
    cuts = counted.select(
        "prefix_tokens", explode(lit(budgets)).alias("budget")
    ).withColumn("characters", longest_prefix_length(col("budget")))
    return cuts.groupBy("budget").agg(
        count_if(col("characters") < size("prefix_tokens")).alias("documents_cut"),
        F.sum(tokens_in_prefix(col("characters"))).alias("tokens_kept"),
        F.sum("characters").alias("characters_kept"),
    )
