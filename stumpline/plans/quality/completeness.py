"""Feed completeness checks: missing records and frequently corrected columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    col,
    count,
    explode,
    lag,
    lit,
    row_number,
    sequence,
    when,
    xxhash64,
)

from stumpline.functions import bitsets
from stumpline.functions.scoring import in_regular_over
from stumpline.functions.text import column_named
from stumpline.functions.times import seconds_between
from stumpline.operators.joins import lookup, prefilter_by_keys
from stumpline.plans.records import with_known_text
from stumpline.sources.schemas import INNINGS_KEY, OVER_KEY
from stumpline.sources.workspace import materialised


def correction_report(
    records: DataFrame, table_name: str, keys: Sequence[str]
) -> DataFrame:
    """Per column, count keys with conflicting values and report their longest ``sent_at`` span.

    This shows which values are unsafe to publish early. Most keys have a single record and can't
    conflict, so records are counted per key first and values are compared only for duplicate keys.
    """
    value_cols = [
        name for name in records.columns if name not in (*keys, "record_id", "sent_at")
    ]
    digests = {name: xxhash64(column_named(name)) for name in value_cols}
    changed_cols = (
        when(F.min(digest) != F.max(digest), name) for name, digest in digests.items()
    )
    valid_records = with_known_text(records).dropna(subset=list(keys))
    key_counts = valid_records.groupBy(*keys).agg(count("*").alias("_records"))
    duplicate_keys = materialised(key_counts.filter("_records > 1").select(*keys))
    return (
        lookup(
            prefilter_by_keys(valid_records, duplicate_keys, keys),
            duplicate_keys.hint("merge"),
            keys,
            "left_semi",
        )
        .groupBy(*keys)
        .agg(
            array_compact(array(*changed_cols)).alias("changed"),
            seconds_between(F.min("sent_at"), F.max("sent_at")).alias("seconds"),
        )
        .select(explode("changed").alias("column_name"), "seconds")
        .groupBy(lit(table_name).alias("table_name"), "column_name")
        .agg(count("*").alias("corrections"), F.max("seconds").alias("longest_seconds"))
    )


def find_missing_balls(deliveries: DataFrame) -> DataFrame:
    """Find overs with gaps in their ball numbers, and overs skipped entirely within an innings."""
    over = col("over")
    previous_over = lag(over, default=-1).over(
        Window.partitionBy(*INNINGS_KEY).orderBy(over)
    )
    is_present = col("expected") == over
    return (
        _ball_gaps(deliveries)
        .withColumn("previous", previous_over)
        .withColumn("expected", explode(sequence(col("previous") + 1, over)))
        .filter(~is_present | (col("balls_missing") > 0))
        .select(
            *INNINGS_KEY,
            col("expected").alias("over"),
            when(is_present, col("balls_seen")).otherwise(0).alias("balls_seen"),
            when(is_present, col("balls_missing")).alias("balls_missing"),
            when(is_present, col("first_missing")).otherwise(1).alias("first_missing"),
        )
    )


def _ball_gaps(deliveries: DataFrame) -> DataFrame:
    """Count seen and missing balls per over. Bitsets usually shrink an over to one shuffled row."""
    bit_index = col("ball") - 1
    bitset_words = (
        deliveries.dropna(subset=list(INNINGS_KEY))
        .filter(in_regular_over() & (col("ball") >= 1))
        .groupBy(*OVER_KEY, bitsets.word_index(bit_index).alias("word"))
        .agg(
            bitsets.bitset_agg(bit_index).alias("bits"), F.max("ball").alias("highest")
        )
        .repartition(*INNINGS_KEY)
    )
    position = row_number().over(Window.partitionBy(*OVER_KEY).orderBy("word")) - 1
    # If a word's index exceeds its row position, an earlier word is missing entirely.
    gap_offset = when(col("word") > col("place"), 0).otherwise(
        bitsets.first_unset_bit("bits")
    )
    missing_ball = when(
        gap_offset < bitsets.WORD_SIZE,
        col("place") * bitsets.WORD_SIZE + gap_offset + 1,
    )
    balls_seen = F.sum(bit_count("bits")).cast("int")
    return (
        bitset_words.withColumn("place", position)
        .groupBy(*OVER_KEY)
        .agg(
            balls_seen.alias("balls_seen"),
            (F.max("highest") - balls_seen).alias("balls_missing"),
            F.min(missing_ball).alias("first_missing"),
        )
    )
