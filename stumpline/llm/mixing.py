"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

Upsampling a source to 2.4 times its size yields two guaranteed copies of every document. The
remaining 0.4 is a fixed-size sample: documents are ranked by the odds of a uniform draw divided by
the odds of their inclusion probability, and selected in order until the sample size is reached.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from stumpline.llm.columns import (
    temp_column_name,
    flatten_struct,
    text_or_empty,
    word_count,
)
from stumpline.operators.joins import lookup
from stumpline.operators.ordered import (
    row_position,
    sum_after,
    running_sum,
    with_running_aggregates,
)
from stumpline.sources.workspace import materialised

_RANDOM_BITS = 52


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from a repeating cycle, in code point order, nulls last."""
    sources = documents.select("source").distinct().withColumn("last", isnull("source"))
    numbered = with_running_aggregates(
        sources, [], ["last", "source"], position=row_position()
    )
    cycle_idx = ((col("position") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", get(lit(list(map(float, cycle))), cycle_idx).alias("weight")
    )


def with_mix_copies(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    size: Column | None = None,
    importance: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` and ``copies``, and its source's ``source_size`` and ``target``.

    The total budget is ``share`` times the corpus size, allocated by the ``weights`` table
    (``source``, ``weight``). Each target is capped at ``max_repeats`` times the source size, and
    the excess is redistributed by weight. Null is treated as a regular source; a source without a
    weight gets a target of zero.

    ``size`` defaults to the word count and sets the unit of the sample size: each source ends up
    within half a document of its target. Use a constant 1 to sample by document count. Inclusion
    probabilities are proportional to ``importance``, which defaults to ``log1p(size)`` to favour
    whole articles over fragments. Documents without a positive importance, such as empty texts,
    get only the guaranteed copies.

    Draws are hashed from the ``seed``, id and text, so results are reproducible and duplicate rows
    get the same outcome. Only sizes and draws are ranked, and the ranking of each source is
    distributed across tasks, however large it is.
    """
    return flatten_struct(
        *_with_sampling_result(
            documents, weights, share, max_repeats, size, importance, seed
        )
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    size: Column | None = None,
    importance: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each document unchanged, once per copy assigned by :func:`with_mix_copies`."""
    with_result, result_col = _with_sampling_result(
        documents, weights, share, max_repeats, size, importance, seed
    )
    copies = explode(array_repeat(lit(0), col(result_col)["copies"]))
    return with_result.withColumn(result_col, copies).drop(result_col)


def compute_source_targets(
    sources: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Add ``target`` to rows of ``source``, ``source_size`` and ``weight``.

    Uses water-filling: every source gets the same allocation per unit of weight, up to its cap.
    Sources saturate in order of cap / weight. Each source yields a candidate rate by assuming that
    all earlier sources are capped, and the actual rate is the largest candidate.
    """
    cap = col("source_size") * max_repeats
    weight = col("weight")
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    running_totals = with_running_aggregates(
        sources.filter(weight > 0).withColumn("full_at", cap / weight),
        [],
        ["full_at", "source"],
        caps=running_sum(cap),
        later_weight=sum_after(weight),
    )
    candidate_rate = (budget - (col("caps") - cap)) / (col("later_weight") + weight)
    allocation_rate = running_totals.agg(F.max(candidate_rate)).first()[0] or 0.0
    return sources.withColumn(
        "target", least(cap.cast("double"), weight * allocation_rate)
    )


def _with_sampling_result(
    documents: DataFrame,
    weights: DataFrame,
    share: float,
    max_repeats: int,
    size: Column | None,
    importance: Column | None,
    seed: int,
) -> tuple[DataFrame, str]:
    """Add a struct column of sampling results, and return the DataFrame and the column's name."""
    doc_col = temp_column_name()
    plan_col = temp_column_name()
    with_stats = documents.withColumn(
        doc_col, zeroifnull(word_count() if size is None else size)
    )
    random_bits = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", text_or_empty()), 64 - _RANDOM_BITS
    )
    clipped_importance = greatest(
        log1p(doc_col) if importance is None else importance, lit(0.0)
    )
    with_stats = with_stats.withColumn(
        doc_col,
        struct(
            col(doc_col).cast("long").alias("size"),
            clipped_importance.alias("importance"),
            ((random_bits + 0.5) / 2**_RANDOM_BITS).alias("draw"),
        ),
    )
    doc_stats = materialised(
        with_stats.select("source", col(doc_col).alias("document"))
    )
    plans = _build_sampling_plans(
        doc_stats, weights, share, max_repeats
    ).withColumnRenamed("plan", plan_col)

    document, plan = col(doc_col), col(plan_col)
    is_sampled = coalesce(_pareto_rank(document, plan) <= plan["last_rank"], lit(False))
    result = struct(
        document["size"].alias("size"),
        plan["source_size"].alias("source_size"),
        plan["target"].alias("target"),
        (plan["certain"] + is_sampled.cast("int")).cast("int").alias("copies"),
    )
    return (
        lookup(with_stats, plans, ["source"])
        .withColumn(doc_col, result)
        .drop(plan_col),
        doc_col,
    )


def _build_sampling_plans(
    doc_stats: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Build a ``plan`` per ``source`` from which copy counts can be computed row by row."""
    size = col("document.size")
    totals = doc_stats.groupBy("source").agg(
        F.sum(size).alias("source_size"),
        F.sum(size * col("document.importance")).alias("mass"),
    )
    source_weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    weighted = lookup(totals, source_weights, ["source"]).withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    guaranteed_copies = zeroifnull(floor(try_divide("target", "source_size")))
    sample_size = col("target") - guaranteed_copies * col("source_size")
    plan = struct(
        "source_size",
        "target",
        "mass",
        guaranteed_copies.alias("certain"),
        sample_size.alias("sample_size"),
    )
    plans = compute_source_targets(materialised(weighted), share, max_repeats).select(
        "source", plan.alias("plan")
    )

    ranked = (
        lookup(doc_stats, plans, ["source"])
        .withColumn("rank", _pareto_rank(col("document"), col("plan")))
        .filter(col("rank").isNotNull())
        .groupBy("source", "rank", "plan.sample_size")
        .agg(F.sum(size).alias("size"))
    )
    rank_cutoffs = (
        with_running_aggregates(
            ranked, ["source"], ["rank"], filled=running_sum("size")
        )
        .filter(col("filled") - col("size") / 2 <= col("sample_size"))
        .groupBy("source")
        .agg(F.max("rank").alias("last_rank"))
    )
    plan_with_cutoff = (
        col("plan").withField("last_rank", col("last_rank")).alias("plan")
    )
    return materialised(
        lookup(plans, rank_cutoffs, ["source"]).select("source", plan_with_cutoff)
    )


def _pareto_rank(document: Column, plan: Column) -> Column:
    """Return draw odds divided by inclusion odds: 0 if inclusion is certain, null if impossible."""
    inclusion_prob = try_divide(
        plan["sample_size"] * document["importance"], plan["mass"]
    )
    inverse_odds = when(
        inclusion_prob > 0, greatest(1 - inclusion_prob, lit(0.0)) / inclusion_prob
    )
    return document["draw"] / (1 - document["draw"]) * inverse_odds
