"""Tests that the bowler ranking keeps player data distributed."""

from stumpline.operators import fixed_point
from stumpline.plans.models import networks
from stumpline.sources import schemas
from stumpline.sources.workspace import materialised
from tests.support import row_multiset, make_feed_df, get_executed_plan, values


def test_duel_rank_never_broadcasts_players(spark, monkeypatch):
    plans = []

    def capture_plan_and_materialise(df):
        plans.append(get_executed_plan(df))
        return materialised(df)

    for module in (networks, fixed_point):
        monkeypatch.setattr(module, "materialised", capture_plan_and_materialise)
    wicket = {
        "match_id": 1,
        "inning": 1,
        "over": 0,
        "is_wicket": 1,
        "dismissal_kind": "bowled",
    }
    deliveries = [
        {**wicket, "ball": ball, "player_dismissed": batter, "bowler": bowler}
        for ball, (batter, bowler) in enumerate([("Al", "Bo"), ("Bo", "Al")], start=1)
    ]
    ranked_df = networks.player_duel_rank(
        make_feed_df(spark, schemas.DELIVERIES, deliveries)
    )
    assert values(ranked_df) == row_multiset(("Al", 1, 1.0), ("Bo", 1, 1.0))
    assert not [plan for plan in plans if "Broadcast" in plan]
