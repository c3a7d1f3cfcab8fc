"""Tests that partition sizes in the ball fact table stay bounded as the feed grows."""

from stumpline.operators import skew
from stumpline.plans.dashboard.facts import ball_facts
from stumpline.sources import schemas
from tests.support import make_feed_df, values


def test_partition_count_scales_with_delivery_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    deliveries = [
        {"match_id": n, "inning": 1, "over": 0, "ball": 1} for n in range(2000)
    ]
    facts_df = ball_facts(
        make_feed_df(spark, schemas.DELIVERIES, deliveries),
        make_feed_df(spark, schemas.MATCHES, [{"id": 1}]),
        make_feed_df(spark, schemas.PLAYERS, [{"name": "Al"}]),
    )
    partition_sizes = values(facts_df.selectExpr("spark_partition_id()")).values()
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 150
