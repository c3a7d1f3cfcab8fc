"""Tests for the tables that validation and publishing jobs write as a side effect."""

from collections import Counter
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit

from stumpline.catalogue import QUERIES
from stumpline.plans.dashboard import facts
from stumpline.plans.landing.parsing import explode_data_lines
from stumpline.plans.quality.verification import verify_load
from stumpline.sources import schemas
from stumpline.sources.datasets import read_table, create_local_df
from tests.support import row_multiset, make_feed_df, values

CORRUPTIONS = {
    "doubled": lambda df: df.union(df.limit(1)),
    "missing": lambda df: df.filter("ball = 1"),
    "unknown": lambda df: df.withColumn("ball", col("ball") + 1),
}


@pytest.mark.parametrize("feed", ["matches", "deliveries"])
def test_every_record_is_either_accepted_or_quarantined(
    spark, odd_dir, warehouse, feed
):
    violations_df = QUERIES[f"validate_{feed}"](spark, odd_dir, warehouse.root)
    quarantined_df = warehouse.read(f"quarantined_{feed}")
    combined_df = warehouse.read(f"accepted_{feed}").union(
        quarantined_df.drop("broken_rules")
    )
    assert values(combined_df) == Counter(
        set(values(read_table(spark, odd_dir, f"{feed}_raw")))
    )
    assert (
        values(quarantined_df, "record_id").keys()
        == values(violations_df, "record_id").keys()
    )


def test_every_line_is_either_accepted_or_quarantined(spark, odd_dir, warehouse):
    quarantined_df = QUERIES["quarantine_csv_lines"](spark, odd_dir, warehouse.root)
    combined_df = warehouse.read("accepted_lines").union(quarantined_df.drop("reason"))
    lines_df = explode_data_lines(read_table(spark, odd_dir, "landing_files"))
    assert values(combined_df) == values(lines_df, *combined_df.columns)


def test_ball_facts_are_partitioned_by_season_and_published_only_if_valid(
    spark, warehouse
):
    balls = [
        {"match_id": m, "inning": 1, "over": 0, "ball": b}
        for m in (1, 2)
        for b in (1, 2)
    ]
    feeds = (
        make_feed_df(spark, schemas.DELIVERIES, balls),
        make_feed_df(spark, schemas.MATCHES, [{"id": 1, "date": "01-02-2022"}]),
        make_feed_df(spark, schemas.PLAYERS, []),
    )
    published_df = facts.publish_ball_facts(*feeds, warehouse)
    partition_dirs = {Path(file).parent.name for file in published_df.inputFiles()}
    assert partition_dirs == {"season_year=2022", "season_year=other"}

    for corrupt in CORRUPTIONS.values():
        with mock.patch.object(facts, "ball_facts", return_value=corrupt(published_df)):
            with pytest.raises(ValueError, match="doubled or unknown"):
                facts.publish_ball_facts(*feeds, warehouse)
    assert values(warehouse.read("ball_facts")) == values(published_df)


def test_verify_load_detects_missing_duplicated_and_modified_rows(spark):
    schema = "record_id bigint, batter string, bowler string"
    matching_rows = [(1, "Bo", "Al"), (1, "Bo", "Al"), (None, None, None)]
    cleaned_df = create_local_df(
        spark, [*matching_rows, (2, "", "Al"), (3, "Cy", "Al"), (4, "Bo", None)], schema
    )
    stored_df = create_local_df(
        spark, [*matching_rows, *[(3, "Cy", "Al")] * 2, (4, None, "Bo")], schema
    )
    assert values(
        verify_load(cleaned_df, stored_df.withColumn("note", lit("ignored")))
    ) == row_multiset(
        (2, 1, 0, "missing"),
        (3, 1, 2, "surplus"),
        (4, 1, 0, "missing"),
        (4, 0, 1, "surplus"),
    )
