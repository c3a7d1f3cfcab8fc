"""Tests that the correction report compares values only for keys with multiple records."""

from unittest import mock

from stumpline.plans.quality import completeness
from stumpline.sources import schemas
from tests.support import row_multiset, make_feed_df, values


def test_values_of_single_record_keys_are_not_shuffled(spark):
    players = [{"player_id": n, "team": "Owls"} for n in range(100)]
    players += [
        {"player_id": 99, "team": "Bats"},
        {"player_id": 0, "team": " Owls"},
        {},
        {},
    ]
    players_df = make_feed_df(spark, schemas.PLAYERS, players)
    with mock.patch.object(
        completeness, "lookup", wraps=completeness.lookup
    ) as lookup_spy:
        report_df = completeness.correction_report(players_df, "players", ["player_id"])
    assert values(report_df) == row_multiset(("players", "team", 1, 1.0))
    assert values(lookup_spy.call_args.args[0], "player_id") == {(0,): 2, (99,): 2}
