"""Test distributed operators against plain Python reference implementations on skewed input."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from operator import ge, le

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from stumpline.operators import ordered, skew
from stumpline.operators.components import connected_components, distinct_edges
from stumpline.operators.fixed_point import solve_fixed_point
from stumpline.operators.joins import interval_join, lookup
from stumpline.operators.latest import deduplicate_records, latest_per_key
from stumpline.operators.quantiles import exact_percentiles
from stumpline.operators.ranking import with_rank
from stumpline.operators.similar_text import find_similar_pairs
from stumpline.plans.quality.duplicates import duplicate_player_candidates
from stumpline.sources import schemas
from stumpline.sources.datasets import create_local_df
from tests.brute_force import find_connected_components, edit_distance
from tests.support import (
    LARGE_DATA_CONF,
    timestamp_at,
    configured,
    make_feed_df,
    get_executed_plan,
    values,
)

KEYS = ["hot"] * 6 + ["a", "b", None]


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def series():
    """Return (key, step, amount) tuples, ordered by step within each key."""
    rng = random.Random(1)
    return [
        (rng.choice(KEYS), n, rng.choice([None, *range(-3, 9)])) for n in range(400)
    ]


@pytest.fixture
def rows(spark, series):
    return create_local_df(spark, series[::-1], "key string, step int, amount int")


def amounts_by_key(series):
    groups = defaultdict(list)
    for key, step, amount in series:
        groups[key].append((step, amount))
    return groups


def non_null_amounts(entries):
    return [amount for _, amount in entries if amount is not None]


def largest_partition_share(rows):
    sizes = [
        row["count"] for row in rows.groupBy(spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("split", [True, False])
def test_running_aggregates_span_partition_boundaries(rows, series, split):
    aggregates = {
        "place": ordered.row_position(),
        "so_far": ordered.running_sum("amount"),
        "after": ordered.sum_after("amount"),
        "lowest": ordered.min_before("amount"),
        "highest": ordered.max_before("amount"),
        "lowest_ahead": ordered.min_after("amount"),
    }
    expected = Counter(
        (
            step,
            n + 1,
            sum(non_null_amounts(group[: n + 1])),
            sum(non_null_amounts(group[n + 1 :])),
            min(non_null_amounts(group[:n]), default=None),
            max(non_null_amounts(group[:n]), default=None),
            min(non_null_amounts(group[n + 1 :]), default=None),
        )
        for group in amounts_by_key(series).values()
        for n, (step, _) in enumerate(group)
    )
    result_df = ordered.with_running_aggregates(
        rows, ["key"], ["step"], split, **aggregates
    )
    assert values(result_df, "step", *aggregates) == expected


def test_running_aggregates_distribute_single_key_across_partitions(spark):
    single_key_df = spark.range(20_000).withColumn("key", col("id") >= 0)
    with configured(spark, {"spark.sql.shuffle.partitions": "32"}):
        numbered_df = ordered.with_running_aggregates(
            single_key_df, ["key"], ["id"], place=ordered.row_position()
        )
        assert largest_partition_share(numbered_df.filter("place = id + 1")) < 0.25


@pytest.mark.parametrize("block_rows", [2, 16, 4096])
def test_previous_values_span_block_boundaries(rows, series, block_rows):
    numbered_df = ordered.with_running_aggregates(
        rows, ["key"], ["step"], False, place=ordered.row_position()
    )
    result_df = ordered.with_previous_values(
        numbered_df, ["key"], "place", "amount", 5, "recent", block_rows
    )
    assert values(result_df, "step", "recent") == Counter(
        (step, tuple(non_null_amounts(group[max(n - 5, 0) : n])))
        for group in amounts_by_key(series).values()
        for n, (step, _) in enumerate(group)
    )


@pytest.mark.parametrize(
    ("looks_ahead", "pick", "usable"), [(True, min, ge), (False, max, le)]
)
def test_as_of_join_finds_nearest_event_in_given_direction(
    spark, looks_ahead, pick, usable
):
    rng = random.Random(2)
    left_rows = [
        (n, rng.choice([*KEYS, "lonely"]), rng.randrange(60)) for n in range(200)
    ]
    events = [
        (rng.choice(KEYS), rng.randrange(50), rng.randrange(4)) for _ in range(100)
    ]
    joined_df = ordered.join_as_of(
        create_local_df(spark, left_rows, "id int, key string, since int"),
        create_local_df(spark, events, "key string, time int, run int"),
        ["key"],
        "since",
        ["time", "run"],
        looks_ahead,
    )

    def find_nearest_event(key, since):
        candidates = (
            event[1:] for event in events if event[0] == key and usable(event[1], since)
        )
        return pick(candidates, default=(None, None))

    expected = Counter(
        (n, *find_nearest_event(key, since)) for n, key, since in left_rows
    )
    assert values(joined_df, "id", "time", "run") == expected


def test_interval_join_handles_intervals_of_any_length(spark):
    rng = random.Random(3)
    offsets = [rng.choice([-1, 1]) * 2 ** rng.randrange(28) for _ in range(60)]
    intervals = [
        (n, n % 2, timestamp_at(rng.choice(offsets)), timestamp_at(rng.choice(offsets)))
        for n in range(80)
    ]
    events = [(n, n % 2, timestamp_at(offset)) for n, offset in enumerate(offsets)]
    joined_df = interval_join(
        create_local_df(
            spark, intervals, "period int, key int, start timestamp, end timestamp"
        ),
        create_local_df(spark, events, "event int, key int, time timestamp"),
        ["key"],
        "start",
        "end",
        "time",
    )
    assert values(joined_df, "period", "event") == Counter(
        (interval_id, event_id)
        for interval_id, key, start, end in intervals
        for event_id, event_key, time in events
        if key == event_key and start <= time <= end
    )


def test_exact_percentiles(rows, series):
    expected = Counter()
    for key, group in amounts_by_key(series).items():
        amounts = sorted(non_null_amounts(group))
        percentiles = (
            amounts[math.ceil(len(amounts) * percent / 100) - 1] for percent in (50, 95)
        )
        expected[(key, *percentiles)] += 1
    assert (
        values(exact_percentiles(rows, ["key"], "amount", p50=50, p95=95)) == expected
    )


def test_equal_scores_share_a_rank(rows, series):
    groups = amounts_by_key(series)
    ranked_df = with_rank(
        rows.dropna(subset="amount"), ["key"], "amount", descending=True
    )
    assert values(ranked_df, "step", "position") == Counter(
        (step, 1 + sum(other > amount for other in non_null_amounts(groups[key])))
        for key, step, amount in series
        if amount is not None
    )


def test_latest_per_key_reduces_hot_key_before_shuffle(rows, series):
    latest_df = latest_per_key(rows, ["key"], "step")
    groups = amounts_by_key(series)
    assert values(latest_df) == Counter(
        (key, *groups[key][-1]) for key in ("hot", "a", "b")
    )
    assert "Partial" in get_executed_plan(latest_df).partition("Exchange")[2]


def test_deduplicate_records_handles_heavily_duplicated_record(spark):
    ids_df = spark.range(3 * skew.HOT_KEY_ROWS).select(
        least("id", lit(5000)).alias("record_id")
    )
    assert values(deduplicate_records(ids_df)) == Counter((n,) for n in range(5001))


def with_way(rows, hot):
    return rows.withColumn("hot", lit(hot))


def test_hot_keys_are_processed_separately(rows, series):
    assert values(
        skew.apply_per_key(rows, "key", with_way, 100), "step", "hot"
    ) == Counter((step, key == "hot") for key, step, _ in series if key is not None)


def test_normal_keys_use_default_path_regardless_of_hot_key_count(spark):
    rows = spark.range(6500).selectExpr("if(id < 6000, id % 2000, id) AS key")
    flagged_df = skew.apply_per_key(rows, "key", with_way, hot_rows=2)
    assert values(flagged_df, col("key") < 2000, "hot") == {
        (True, True): 6000,
        (False, False): 500,
    }


def test_same_name_candidate_pairs_are_distributed_across_partitions(spark):
    same_name_players = [
        {"player_id": n, "name": "Bo Li", "born": "01-01-1990"} for n in range(4000)
    ]
    pairs_df = duplicate_player_candidates(
        make_feed_df(spark, schemas.PLAYERS, same_name_players)
    )
    totals = pairs_df.agg(
        count("*"), F.sum(col("player_id_a") + col("player_id_b"))
    ).first()
    assert totals == (7_998_000, 3999 * 7_998_000)
    assert largest_partition_share(pairs_df) < 0.25


def test_only_large_groups_are_salted(rows, series):
    sizes = values(skew.with_salt(rows, ["key"], "step", 60), "key", "part")
    assert sizes.total() == len(series)
    assert {key for key, salt in sizes if salt > 1} == {"hot"}
    assert max(sizes.values()) < 90


def test_lookup_allows_aqe_skew_join_optimisation(spark):
    facts_df = spark.range(60_000).withColumn(
        "key", greatest(col("id") - 40_000, lit(0))
    )
    counts_df = facts_df.groupBy("key").count()
    assert "skew=true" in get_executed_plan(lookup(facts_df, counts_df, ["key"]))


@pytest.mark.parametrize(
    "crowd_size", [0, 6, 1000], ids=["all crowded", "some", "none"]
)
def test_find_similar_pairs_returns_every_pair_within_two_edits(spark, crowd_size):
    rng = random.Random(4)
    texts = sorted(
        {"".join(rng.choices("ab🏏", k=rng.randint(0, 11))) for _ in range(400)}
    )
    pairs_df = find_similar_pairs(
        create_local_df(spark, [(1, text) for text in texts], "key int, text string"),
        ["key"],
        "text",
        crowd_size,
    )
    assert values(pairs_df, "text_a", "text_b", "edits") == Counter(
        (a, b, distance)
        for a, b in combinations(texts, 2)
        if (distance := edit_distance(a, b)) <= 2
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [
        *((n, n + 1) for n in range(150)),
        *((1000, n) for n in range(1001, 1200)),
        *((rng.randrange(2000, 2100), rng.randrange(2100, 2200)) for _ in range(90)),
    ]
    invalid_edges = [(5000, 5000), (5001, None)]
    edges_df = distinct_edges(
        create_local_df(spark, edges + invalid_edges, "x int, y int"), "x", "y"
    )
    members = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        members[component].add(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, find_connected_components(edges))
    )


def cosine_step(state):
    next_value = cos(col("value") * col("factor"))
    return state.withColumns(
        {"proposal": next_value, "error": F.abs(next_value - col("value"))}
    )


def test_solve_fixed_point_converges_or_raises(spark):
    rows = [(factor, 0.0, 1.0) for factor in (0.5, 1.0, 1.2)]
    initial_df = create_local_df(
        spark, rows, "factor double, value double, weight double"
    )
    for factor, value, _ in solve_fixed_point(
        initial_df, cosine_step, 1e-4, max_steps=15
    ).collect():
        assert value == pytest.approx(math.cos(value * factor), abs=1e-4)
    with pytest.raises(ArithmeticError):
        solve_fixed_point(initial_df, cosine_step, 1e-4, max_steps=2)
