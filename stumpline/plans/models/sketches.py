"""Approximate aggregations that use fixed-size sketches to avoid shuffling all players."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    substring_index,
    trunc,
)

from stumpline.functions.times import seconds_between, utc_day
from stumpline.plans.records import with_known_text

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# Partition sketches are first merged into this many groups, so no single task receives them all.
MERGE_GROUPS = 256


def monthly_batter_sketches(deliveries: DataFrame) -> DataFrame:
    """Count ball records and build a HyperLogLog sketch of batters for each UTC month."""
    return (
        with_known_text(deliveries)
        .dropna(subset=["batter", "bowled_at"])
        .groupBy(trunc(utc_day("bowled_at"), "month").alias("month"))
        .agg(
            count("*").alias("ball_rows"),
            hll_sketch_agg("batter", HLL_PRECISION).alias("sketch"),
        )
    )


def distinct_batters(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct batters per month, per year and overall by merging monthly sketches."""
    month_start = col("month").cast("string")
    periods = array(
        substring_index(month_start, "-", 2),
        substring_index(month_start, "-", 1),
        lit("all"),
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("ball_rows").alias("ball_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("batters"),
        )
    )


def feed_delay(deliveries: DataFrame) -> DataFrame:
    """Estimate quantiles of the seconds from ``bowled_at`` to ``sent_at`` per batting team."""
    delay = seconds_between("bowled_at", "sent_at")
    quantiles = percentile_approx(
        delay, list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_known_text(deliveries)
        .filter(col("bowled_at").isNotNull())
        .groupBy("batting_team")
        .agg(count("*").alias("ball_rows"), quantiles.alias("quantiles"))
        .withColumns(
            {name: col("quantiles")[i] for i, name in enumerate(DELAY_QUANTILES)}
        )
        .drop("quantiles")
    )


def busiest_batters(deliveries: DataFrame, share: float = 0.002) -> DataFrame:
    """Return all batters with at least ``share`` of the ball records, and none below half of that.

    Builds a frequent-items sketch in one pass, with a count error of at most 3.5 / num_counters of
    all rows. The sketch is sized for an error of ``share / 4``, so a threshold of ``0.75 * share``
    satisfies both guarantees.
    """
    num_counters = math.ceil(3.5 / (share / 4))
    num_candidates = math.ceil(2 / share)
    return (
        with_known_text(deliveries)
        .filter(col("batter").isNotNull())
        .groupBy(pmod(spark_partition_id(), lit(MERGE_GROUPS)))
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(batter, {num_counters})").alias("sketch"),
        )
        # Group by a constant: unlike a global aggregate, this skips the combine on empty input.
        .groupBy(lit("all"))
        .agg(
            F.sum("rows").alias("rows"),
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        )
        .select(
            "rows", inline(expr(f"approx_top_k_estimate(sketch, {num_candidates})"))
        )
        .filter(col("count") >= 0.75 * share * col("rows"))
        .select(col("item").alias("batter"), col("count").alias("ball_rows"))
    )
