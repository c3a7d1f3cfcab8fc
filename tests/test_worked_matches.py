"""Tests on three small synthetic matches, with hand-computed results."""

from datetime import date

import pytest

from stumpline.catalogue import QUERIES
from stumpline.plans.quality.completeness import find_missing_balls
from stumpline.plans.quality.consistency import reconcile_results
from stumpline.plans.quality.registrations import check_registrations
from stumpline.sources import schemas
from tests.support import (
    timestamp_at,
    row_multiset,
    make_feed_df,
    with_record_metadata,
    values,
    write_tables,
)

MARCH_1, MARCH_5, MARCH_9 = (date(2022, 3, day) for day in (1, 5, 9))


def match(match_id, match_date, match_type, team1, team2, winner, result):
    teams = {"team1": team1, "team2": team2, "toss_winner": team1, "winner": winner}
    return {
        "id": match_id,
        "date": match_date,
        "match_type": match_type,
        "result": result,
        **teams,
    }


def make_oval_match_fields(margin, target_runs, target_overs, method, player_id):
    chase = {
        "result_margin": margin,
        "target_runs": target_runs,
        "target_overs": target_overs,
    }
    return {
        "venue": "Oval",
        "toss_decision": "bat",
        "method": method,
        "player_id": player_id,
        **chase,
    }


def ball(place, batter, bowler, runs, extras=0, **overrides):
    is_owls_batter = batter.strip() in ("Al", "Bo", "Ed")
    batting_context = (
        ("Owls", "Bats", "Bo") if is_owls_batter else ("Bats", "Owls", "Di")
    )
    return {
        **dict(zip(schemas.BALL_KEY, place, strict=True)),
        **dict(
            zip(
                ("batting_team", "bowling_team", "non_striker"),
                batting_context,
                strict=True,
            )
        ),
        "batter": batter,
        "bowler": bowler,
        "batter_runs": runs,
        "extra_runs": extras,
        "total_runs": None if runs is None else runs + extras,
        **overrides,
    }


def out(player, kind, fielder):
    return {
        "is_wicket": 1,
        "player_dismissed": player,
        "dismissal_kind": kind,
        "fielder": fielder,
    }


FIRST_MATCH = match(1, "01-03-2022", "League", "Owls", "Bats", "Owls ", "runs")
FIRST_MATCH |= make_oval_match_fields("47", "58", "20", "NA", "1")
MATCHES = [
    {**FIRST_MATCH, "winner": "Bats", "result": "wickets", "result_margin": "47*"},
    FIRST_MATCH,
    match(2, "05/03/2022", "League", "Bats", "Owls", "Owls", "wickets")
    | make_oval_match_fields("10", "4", "1.2", "D/L", " 1.9"),
    match(3, "2022-03-09", "Final", "Owls", "Bats", "NA", "no result")
    | {"method": " D/L", "player_id": "9"},
    match(None, None, None, "Cats", "Cats", "Dogs", None),
]
# The second record corrects the first, the eleventh is sent twice, and the last has a null key.
BALLS = [
    ball((1, 1, 0, 1), "Al", "Cy", 4),
    *(ball((1, 1, 0, n), "Al", "Cy", 6) for n in range(1, 7)),
    ball((1, 1, 1, 1), "Al", "Di", 0, 1, extras_type="wides"),
    ball((1, 1, 1, 2), "Al", "Di", 6),
    ball((1, 1, 1, 3), "Al", "Di", 6),
    ball((1, 1, 1, 4), "Al", "Di", 4),
    ball((1, 1, 1, 5), "Al", "Di", None, **out("Al", "caught", "Cy")),
    ball((1, 1, 1, 6), "Ed", "Di", 0, 4, extras_type="byes"),
    *(ball((1, 2, 0, n), "Cy", "Bo", 0) for n in range(1, 7)),
    ball((1, 2, 1, 1), "Cy", "Bo", 6),
    ball((1, 2, 1, 2), "Cy", "Bo", 4, **out("Di", "run out", "Al")),
    ball((2, 1, 0, 1), "Cy", "Bo", 3),
    ball((2, 2, 0, 1), " Al ", "Cy", 4),
    ball((None, 1, 0, 1), "Bo", "NA", 13),
]
PLAYERS = [
    {"player_id": 1, "name": "Al", "team": "Bats", "average": "20"},
    {"player_id": 1, "name": "Al", "team": " Bats", "average": "20"},
    {"player_id": 1, "name": "Al", "team": "Owls", "average": "20.5"},
    {"player_id": None, "name": "Bo", "team": "\tOwls ", "average": "-"},
    {"player_id": 2, "name": "Cy", "team": "NA"},
]

NOT_OUT = (False, None, None)


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    balls = with_record_metadata(BALLS)
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        matches_raw=with_record_metadata(MATCHES)[::-1],
        deliveries_raw=[*balls[::-1], balls[10]],
        players_raw=with_record_metadata(PLAYERS)[::-1],
    )


def test_text_profile(spark, worked_dir):
    assert values(QUERIES["profile_text_columns"](spark, worked_dir)) >= row_multiset(
        ("players_raw", "team", 5, 0, 0, 1, 2, 1, 4, 6),
        ("players_raw", "role", 5, 5, 0, 0, 0, 0, 0, None),
    )


def test_missing_balls_and_overs(spark):
    positions = [(0, 1), (0, 1), (0, 2), (0, 5), (2, 1), (20, 3), (3, None)]
    balls = make_feed_df(
        spark, schemas.DELIVERIES, [ball((1, 1, *p), "Al", "Cy", 0) for p in positions]
    )
    assert values(find_missing_balls(balls)) == row_multiset(
        (1, 1, 0, 3, 2, 3), (1, 1, 1, 0, None, 1)
    )


def test_result_reconciliation_accounts_for_rain_and_missing_deliveries(spark):
    # The first team scores 6 in the given over and the second 4, so the margin should be 2 runs.
    cases = [
        (" D/L ", 0, "wickets", "9", "rain"),
        ("d/l", 0, "wickets", "9", "rain"),
        ("NA", 1, "runs", "9", "incomplete"),
        ("NA", 1, "RUNS", "2", "agrees"),
        ("NA", 0, "runs", "9", "margin_differs"),
        (None, 0, "wickets", "2", "result_differs"),
        (None, 0, "no result", None, "abandoned"),
    ]
    matches, balls = [], []
    for n, (method, over, result, margin, _) in enumerate(cases):
        matches.append(
            {"id": n, "method": method, "result": result, "result_margin": margin}
        )
        balls += [
            ball((n, 1, over, 1), "Al", "Cy", 6),
            ball((n, 2, 0, 1), "Cy", "Al", 4),
        ]
    feeds = make_feed_df(spark, schemas.MATCHES, matches), make_feed_df(
        spark, schemas.DELIVERIES, balls
    )
    statuses = values(reconcile_results(*feeds), "match_id", "status")
    assert statuses == row_multiset(*((n, case[-1]) for n, case in enumerate(cases)))


def test_registration_history_is_tracked_per_player(spark):
    records = [
        (1, "Namesake", "Owls", 1),
        (2, "Namesake", "Bats", 2),
        (3, "Left", "Owls", 1),
        (3, "Left", "Bats", 2),
        (4, "Leaves later", "Owls", 1),
        (4, "Leaves later", "Bats", 11),
        (5, "Just joined", "Bats", 1),
        (5, "Just joined", "Owls", 10),
        (6, "Teamless", "NA", 1),
        (7, "Shouted", "OWLS\t", 1),
        (8, "Too late", "Owls", 11),
        (None, "No id", "Owls", 1),
        (None, "NO ID EITHER", "Owls", 2),
    ]
    players = [
        {"player_id": i, "name": n, "team": t, "sent_at": timestamp_at(s)}
        for i, n, t, s in records
    ]
    names = sorted({name.capitalize() for _, name, _, _ in records})
    balls = [
        ball(
            (1, 1, 0, n), name, "Cy", 0, batting_team="Owls", bowled_at=timestamp_at(10)
        )
        for n, name in enumerate(names)
    ]
    feeds = make_feed_df(spark, schemas.DELIVERIES, balls), make_feed_df(
        spark, schemas.PLAYERS, players
    )
    assert values(
        check_registrations(*feeds), "batter", "registered_team", "finding"
    ) == row_multiset(
        ("Left", "Bats", "other_team"),
        ("Teamless", None, "no_team"),
        ("Shouted", "OWLS\t", "team_spelling"),
        ("Too late", None, "unregistered"),
    )
