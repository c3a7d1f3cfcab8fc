"""Find all pairs of strings within an edit distance of two, without a cross join.

Split the shorter string of such a pair into segments. Two edits affect at most two segments, so
the rest also occur in the longer string, shifted by at most two positions. Each string is therefore
indexed by a hash of what remains after omitting each pair of segments, and probes the index for
each possible length change in those segments. Only strings that share a hash are compared. The
number of hashes per string is fixed, regardless of string length or group size.

Fewer segments mean fewer hashes, but many similar strings can then share one hot hash. Those
strings are reindexed with finer segments instead of being compared. Hashes that are still hot at
the finest segmentation are salted to spread their comparisons across tasks.
"""

import json
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    from_json,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    pmod,
    sequence,
    substr,
    xxhash64,
    zeroifnull,
)

from stumpline.operators.joins import lookup
from stumpline.operators.skew import dealt_out
from stumpline.sources.workspace import materialised

MAX_EDITS = 2
# Segment counts to try in order. The last splits a typical name into single characters.
SEGMENT_COUNTS = (3, 6, 16)
HOT_HASH_THRESHOLD = 200


class _Gaps(NamedTuple):
    """The indices of two omitted segments and their length deltas from the indexed string."""

    first: int
    second: int
    first_growth: int = 0
    second_growth: int = 0


def find_similar_pairs(
    df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    hot_threshold: int = HOT_HASH_THRESHOLD,
) -> DataFrame:
    """Return pairs of strings with equal keys and a Levenshtein distance of one or two.

    ``df`` should be unique on ``keys`` and ``text_col``. The result contains the keys,
    ``text_a < text_b`` and ``edits``.
    """
    matches = []
    for num_segments in SEGMENT_COUNTS:
        index, probes = _build_index_and_probes(df, keys, text_col, num_segments)
        hot_hashes = _find_hot_hashes(index, hot_threshold)
        if hot_hashes is None:
            matches.append(_match_candidates(index, probes, keys))
            break
        if num_segments == SEGMENT_COUNTS[-1]:
            matches.append(
                _match_candidates_salted(index, probes, keys, hot_hashes, hot_threshold)
            )
            break
        matches.append(
            _match_candidates(
                lookup(index, hot_hashes, ["_hash"], "left_anti"), probes, keys
            )
        )
        # A string also probes its own hashes, so this includes both sides of every skipped pair.
        hot_probes = lookup(probes, hot_hashes, ["_hash"], "left_semi")
        df = materialised(
            hot_probes.select(*keys, col("_probing").alias(text_col)).distinct()
        )
    return reduce(DataFrame.union, matches).distinct()


def _build_index_and_probes(
    df: DataFrame, keys: Sequence[str], text_col: str, num_segments: int
) -> tuple[DataFrame, DataFrame]:
    df = dealt_out(df.select(*keys, text_col), text_col, *keys)
    gaps = [_Gaps(*pair) for pair in combinations(range(num_segments), 2)]
    return (
        _explode_hashes(df, keys, text_col, num_segments, gaps, "_indexed"),
        _explode_hashes(
            df, keys, text_col, num_segments, _expand_length_deltas(gaps), "_probing"
        ),
    )


def _find_hot_hashes(index: DataFrame, threshold: int) -> DataFrame | None:
    """Return the hashes with more than ``threshold`` index entries, or None if there are none."""
    hot_hashes = materialised(
        index.groupBy("_hash").count().filter(col("count") > threshold)
    )
    return None if hot_hashes.isEmpty() else hot_hashes


def _match_candidates_salted(
    index: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    hot_hashes: DataFrame,
    threshold: int,
) -> DataFrame:
    """Match candidates, salting hot index entries and replicating probes to every salt value."""
    num_salts = floor(zeroifnull("count") / (threshold + 1)) + 1
    salted_keys = [*keys, "_part"]
    index_salt = pmod(xxhash64("_indexed"), num_salts)
    probe_salts = explode(sequence(lit(0), num_salts - 1))
    salted_dfs = (
        dealt_out(
            lookup(df, hot_hashes, ["_hash"]).withColumn("_part", salt),
            "_hash",
            *salted_keys,
        )
        for df, salt in ((index, index_salt), (probes, probe_salts))
    )
    return _match_candidates(*salted_dfs, salted_keys).drop("_part")


def _match_candidates(
    index: DataFrame, probes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return (
        index.hint("merge")
        .join(probes, ["_hash", *keys])
        .filter(col("_indexed") != col("_probing"))
        .select(
            *keys,
            least("_indexed", "_probing").alias("text_a"),
            greatest("_indexed", "_probing").alias("text_b"),
            levenshtein("_indexed", "_probing").alias("edits"),
        )
        .filter(col("edits") <= MAX_EDITS)
    )


def _expand_length_deltas(gaps: Iterable[_Gaps]) -> list[_Gaps]:
    """Enumerate the segment length deltas that two edits can cause without shortening the string.

    Adjacent segments form one gap, which also covers both edits falling in the same segment. A
    deletion followed by an insertion is found in reverse, when the other string is the probe.
    """
    adjacent_deltas = [(0, 0), (1, 0), (2, 0)]
    non_adjacent_deltas = [(0, 0), (1, -1), (1, 0), (0, 1), (1, 1)]
    return [
        _Gaps(first, second, *deltas)
        for first, second, *_ in gaps
        for deltas in (adjacent_deltas if second == first + 1 else non_adjacent_deltas)
    ]


def _explode_hashes(
    df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    num_segments: int,
    gaps: list[_Gaps],
    out: str,
) -> DataFrame:
    first, second, first_delta, second_delta = (col("_gaps")[i] for i in range(4))
    total_delta = first_delta + second_delta
    indexed_length = length(text_col) - total_delta

    def get_offset(segment: Column) -> Column:
        return floor(segment * indexed_length / num_segments).cast("int")

    prefix = substr(text_col, lit(1), get_offset(first))
    middle = substr(
        text_col,
        get_offset(first + 1) + first_delta + 1,
        get_offset(second) - get_offset(first + 1),
    )
    suffix = substr(text_col, get_offset(second + 1) + total_delta + 1)
    signature = xxhash64(*keys, indexed_length, first, second, prefix, middle, suffix)
    # Pass the list as JSON: an array literal would cost one JVM call per element.
    gaps_array = from_json(lit(json.dumps(gaps)), "array<array<int>>")
    exploded = df.withColumn("_gaps", explode(gaps_array))
    return exploded.select(*keys, col(text_col).alias(out), signature.alias("_hash"))
