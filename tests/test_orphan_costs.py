"""Test that orphan detection uses one row per value, regardless of Spark's size estimates."""

from stumpline.plans.quality.consistency import orphan_references
from stumpline.sources import schemas
from tests.support import (
    timestamp_at,
    row_multiset,
    make_feed_df,
    get_executed_plan,
    values,
)


def test_orphan_references_avoids_joins(spark):
    balls = [
        {"match_id": 1, "batter": " Al", "bowler": "Cy"},
        {"match_id": 3, "bowler": "Cy"},
    ]
    orphans_df = orphan_references(
        make_feed_df(spark, schemas.MATCHES, [{"id": 1}, {"id": 2}, {}]),
        make_feed_df(spark, schemas.DELIVERIES, balls),
        make_feed_df(
            spark, schemas.PLAYERS, [{"name": "Al "}, {"name": "Bo"}, {"name": "NA"}]
        ),
    )
    assert "Join" not in get_executed_plan(orphans_df)
    assert values(orphans_df) == row_multiset(
        ("unknown_match", "3", 1, timestamp_at(2)),
        ("match_without_balls", "2", 1, timestamp_at(2)),
        ("unknown_bowler", "Cy", 2, timestamp_at(1)),
    )
