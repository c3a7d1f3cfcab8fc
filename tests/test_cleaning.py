"""Tests for cleaning the matches, deliveries and players feeds."""

import pytest

from stumpline.operators.cleaning import cast_int_lenient, trim_strings
from stumpline.operators.totals import with_group_total
from stumpline.plans.loading.feeds import clean_deliveries, clean_matches, clean_players
from stumpline.sources import schemas
from stumpline.sources.datasets import read_table, create_local_df
from tests.support import (
    LARGE_DATA_CONF,
    row_multiset,
    configured,
    make_feed_df,
    get_executed_plan,
    values,
)


def test_trim_strings_changes_only_string_columns(spark):
    schema = "a string, b string, n int, c array<string>"
    df = create_local_df(spark, [("  a b ", "   ", 1, [" x "])], schema)
    trimmed_df = trim_strings(df.toDF("a.b", "back`tick", "n", "nested"))
    assert trimmed_df.columns == ["a.b", "back`tick", "n", "nested"]
    assert values(trimmed_df) == row_multiset(("a b", "", 1, (" x ",)))


def test_lenient_int_cast_truncates_fractions_and_nulls_invalid_values(spark):
    averages = [(36.9,), (-0.5,), (3e9,), (float("nan"),)]
    cast_df = cast_int_lenient(
        create_local_df(spark, averages, "average double"), ["average"]
    )
    assert values(cast_df) == row_multiset((36,), (0,), (None,), (None,))


def test_season_and_rain_flag_are_derived_before_trimming_by_default(spark):
    matches_df = make_feed_df(
        spark,
        schemas.MATCHES,
        [
            {"id": 1, "season": "2008/09", "date": "21-04-2009", "method": "D/L"},
            {"id": 2, "date": " 04-04-2012", "method": " D/L "},
            {"id": 3, "date": "2008-04-18", "method": "d/l"},
            {"id": 4, "date": "NA"},
            {"id": 5, "season": "2013"},
        ],
    )
    assert values(
        clean_matches(matches_df), "id", "season", "method", "rained"
    ) == row_multiset(
        (1, "2009", "D/L", "rain"),
        (2, "-201", "D/L", None),
        (3, "4-18", "d/l", None),
        (4, "", None, None),
        (5, None, None, None),
    )
    trimmed_df = clean_matches(matches_df, trim_first=True).filter("id = 2")
    assert values(trimmed_df, "season", "rained") == row_multiset(("2012", "rain"))
    parsed_rows = clean_matches(matches_df, parse_dates=True).orderBy("id").collect()
    assert [match.season for match in parsed_rows] == [
        "2009",
        "2012",
        "2008",
        None,
        None,
    ]


def test_adds_group_total_to_every_row(spark):
    expected = [
        *[(1, 0, 4, 9)] * 2,
        (1, 0, 1, 9),
        (1, 0, None, 9),
        (1, 1, None, None),
        (1, None, 2, 5),
        (1, None, 3, 5),
        (None, None, 2**31 - 1, 2**32 - 2),
        (None, None, 2**31 - 1, 2**32 - 2),
    ]
    df = create_local_df(spark, [row[:3] for row in expected], "a int, b int, runs int")
    totals_df = with_group_total(df, ["a", "b"], "runs", "total")
    assert values(totals_df) == row_multiset(*expected)


def test_group_total_ignores_non_numeric_strings(spark):
    df = create_local_df(
        spark, [(1, "4"), (1, "NA"), (1, "1.5")], "over int, runs string"
    )
    assert values(
        with_group_total(df, ["over"], "runs", "total"), "total"
    ) == row_multiset(*[(5.5,)] * 3)


@pytest.mark.parametrize(
    "table, clean", [("matches", clean_matches), ("players", clean_players)]
)
def test_cleaning_matches_and_players_avoids_shuffles(spark, sample_dir, table, clean):
    plan = get_executed_plan(clean(read_table(spark, sample_dir, f"{table}_raw")))
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_small_per_over_aggregate_is_broadcast_without_materialising(spark, sample_dir):
    plan = get_executed_plan(
        clean_deliveries(read_table(spark, sample_dir, "deliveries_raw"))
    )
    assert "BroadcastHashJoin" in plan
    assert not [node for node in ("Python", "Window", "ExistingRDD") if node in plan]


def test_group_total_spreads_skewed_null_keys_across_partitions(spark):
    df = spark.range(90_000).selectExpr(
        "*", "if(id % 3 = 0, NULL, id DIV 6) AS key", "1 AS runs"
    )
    with configured(spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "32"}):
        totals_df = with_group_total(df, ["key"], "runs", "total")
        rows = totals_df.selectExpr("*", "spark_partition_id() AS task").collect()
    null_key_rows = [row for row in rows if row.key is None]
    assert {row.total for row in null_key_rows} == {30_000}
    assert len({row.task for row in null_key_rows}) > 1
