"""Tests for physical plans and code paths that only run on large or skewed tables."""

import pytest

from stumpline.catalogue import QUERIES
from stumpline.operators.merge import MAX_FILES_PER_TASK
from stumpline.operators.skew import HOT_KEY_ROWS
from stumpline.plans.dashboard.facts import ball_facts
from stumpline.plans.maintenance.upserts import merge_deliveries
from stumpline.sources.datasets import read_table, read_tables
from tests.odd_feeds import write_skewed_tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    configured,
    get_executed_plan,
    get_sql_spec,
)

PER_MATCH_QUERIES = [
    "innings_totals",
    "batting_scorecards",
    "bowling_figures",
    "over_progression",
    "partnerships",
]
SKEW_AWARE_QUERIES = [
    *PER_MATCH_QUERIES,
    "chase_progress",
    "phase_scoring",
    "season_leaders",
    "batter_form",
    "fastest_fifties",
    "publish_ball_facts",
    "player_history",
    "find_repeated_files",
]


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    return write_skewed_tables(
        tmp_path_factory.mktemp("hot"), seed=2, hot_rows=HOT_KEY_ROWS + 1
    )


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_query_matches_sql_spec_on_skewed_data(spark, hot_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, hot_dir), hot_dir, get_sql_spec(QUERIES[name])
    )


@pytest.mark.parametrize("name", PER_MATCH_QUERIES)
def test_scorecards_shuffle_once_and_prune_unused_columns(spark, sample_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert "commentary" not in plan


def test_ball_facts_shuffle_deliveries_once(spark, sample_dir):
    feeds = read_tables(
        spark, sample_dir, "deliveries_raw", "matches_raw", "players_raw"
    )
    plan_above_deliveries_scan = get_executed_plan(ball_facts(*feeds)).partition(
        "FileScan"
    )[0]
    assert plan_above_deliveries_scan.count("Exchange") == 1


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(inning,2)" in get_executed_plan(
            QUERIES["chase_progress"](spark, sample_dir)
        )


def test_merge_writes_one_file_per_small_bucket(spark, sample_dir, warehouse):
    deliveries = read_table(spark, sample_dir, "deliveries_raw").filter("over = 0")
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m"}):
        merged = merge_deliveries(deliveries, warehouse, "first", bucket_width=8)
    assert (
        len(merged.changed().inputFiles())
        == len(merged.partitions)
        > MAX_FILES_PER_TASK
    )
