"""Test jobs with no SQL equivalent against brute force, error bounds or held-out matches."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from stumpline.catalogue import QUERIES
from stumpline.plans.models import (
    forecasts,
    networks,
    rain,
    resources,
    sketches,
    styles,
)
from stumpline.sources import schemas
from stumpline.sources.datasets import read_table, read_tables
from tests import brute_force
from tests.support import make_feed_df, sql_rows, values

STYLE_FEATURES_SQL = """
    SELECT batter, count(*),
        avg((off_bat = 0)::INT), avg((off_bat = 4)::INT), avg((off_bat = 6)::INT)
    FROM current_balls WHERE faced AND batter IS NOT NULL
    GROUP BY batter HAVING count(*) >= 30 ORDER BY batter
"""


def test_team_strength(spark, data_dir):
    results = sql_rows(
        data_dir,
        """SELECT winner, if(winner = team1, team2, team1) FROM current_matches
           WHERE team1 <> team2 AND winner IN (team1, team2)""",
    )
    teams = QUERIES["team_strength"](spark, data_dir).collect()
    expected = brute_force.fit_bradley_terry(results)
    assert {row.team: row.strength for row in teams} == pytest.approx(
        expected, rel=0.01
    )
    assert {row.team: row.played for row in teams} == Counter(sum(results, ()))
    assert all(
        row.won == sum(winner == row.team for winner, _ in results) for row in teams
    )


def test_team_strength_with_unbeaten_team_and_sparsely_connected_leagues(spark):
    results = [("unbeaten", "a")] * 300 + [("a", "b")] * 120 + [("b", "a")] * 80
    results += [("b", "x"), *[("x", "y"), ("y", "z"), ("z", "x")] * 100]
    matches = [
        {"id": n, "team1": winner, "team2": loser, "winner": winner}
        for n, (winner, loser) in enumerate(results)
    ]
    teams = networks.team_strength(
        make_feed_df(spark, schemas.MATCHES, matches)
    ).collect()
    expected = brute_force.fit_bradley_terry(results)
    assert {row.team: row.strength for row in teams} == pytest.approx(
        expected, rel=0.01
    )


def test_player_duel_rank(spark, data_dir):
    edges = sql_rows(
        data_dir,
        """SELECT player_dismissed, bowler FROM current_balls
           WHERE bowlers_wicket AND player_dismissed <> bowler""",
    )
    players = QUERIES["player_duel_rank"](spark, data_dir).collect()
    expected = brute_force.page_rank(edges)
    assert {row.player: row.score for row in players} == pytest.approx(
        expected, rel=0.005
    )
    assert Counter({row.player: row.wickets for row in players}) == Counter(
        bowler for _, bowler in edges
    )


def test_partner_groups(spark, data_dir):
    edges = sql_rows(
        data_dir,
        """SELECT DISTINCT least(batter, non_striker), greatest(batter, non_striker)
           FROM ball_records WHERE batter <> non_striker""",
    )
    partner_counts = Counter(player for edge in edges for player in edge)
    assert values(QUERIES["partner_groups"](spark, data_dir)) == Counter(
        (player, partner_counts[player], min(component), len(component))
        for component in brute_force.find_connected_components(edges)
        for player in component
    )


def test_duplicate_player_candidates(spark, data_dir):
    current_players = sql_rows(
        data_dir, "SELECT player_id, name, born FROM current_players"
    )
    players_by_birth_date = defaultdict(list)
    for player_id, name, birth_date in current_players:
        if name and birth_date:
            players_by_birth_date[birth_date].append(
                (player_id, name.encode().lower().decode())
            )
    assert values(QUERIES["duplicate_player_candidates"](spark, data_dir)) == Counter(
        (id_a, id_b, distance)
        for players in players_by_birth_date.values()
        for (id_a, name_a), (id_b, name_b) in combinations(sorted(players), 2)
        if (distance := brute_force.edit_distance(name_a, name_b)) <= 2
    )


def test_expected_runs_table(spark, data_dir):
    overs = sql_rows(
        data_dir,
        """SELECT match_id, "over", sum(scored)::BIGINT, count(*) FILTER (is_wicket = 1)
           FROM current_balls WHERE inning = 1 AND "over" BETWEEN 0 AND 19 GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in QUERIES["expected_runs_table"](spark, data_dir).collect()
    }
    expected = brute_force.expected_remaining_runs(overs)
    assert actual == {state: pytest.approx(entry) for state, entry in expected.items()}


def test_rain_targets_are_evaluated_against_allotted_overs(spark):
    cases = {
        1: ("81", "10", "fair"),
        2: ("150", "10", "too_high"),
        3: ("40", "10", "too_low"),
        4: ("161", "20", "fair"),
        5: ("NA", "10", "no_target"),
        6: ("81", "soon", "no_overs"),
        7: ("81", "10", "no_first_innings"),
    }
    matches = [
        {"id": match_id, "method": " D/L", "target_runs": runs, "target_overs": overs}
        for match_id, (runs, overs, _) in cases.items()
    ]
    constant_rate_balls = [
        {"match_id": match_id, "inning": 1, "over": over, "ball": 1, "total_runs": 8}
        for match_id in range(1, 7)
        for over in range(20)
    ]
    targets = rain.rain_revised_targets(
        make_feed_df(spark, schemas.MATCHES, [*matches, {"id": 8, "method": "NA"}]),
        make_feed_df(spark, schemas.DELIVERIES, constant_rate_balls),
        make_feed_df(spark, schemas.STOPPAGES, []),
    ).collect()
    assert {row.match_id: row.verdict for row in targets} == {
        match_id: case[2] for match_id, case in cases.items()
    }
    assert {row.fair_target for row in targets} == {81, 161, None}


def test_fit_curves_recovers_known_parameters():
    strengths = [1, 0.9, 0.75, 0.6, 0.45, 0.3, 0.2, 0.1, 0.05, 0.02]
    states = [
        (
            over,
            wickets_lost,
            5,
            250 * strength * -np.expm1(-0.05 * (20 - over) / strength),
        )
        for over in range(20)
        for wickets_lost, strength in enumerate(strengths)
    ]
    assert resources.fit_curves(states) == (
        pytest.approx(0.05),
        pytest.approx(strengths),
    )


def test_rain_targets_use_only_historical_scoring_and_account_for_stoppage_timing(
    spark,
):
    def make_match(match_id, year, method="d/l"):
        return {
            "id": match_id,
            "date": f"01-06-{year}",
            "method": method,
            "target_overs": "10",
        }

    # The run rate increases, so the last overs are worth most. Only match 0 is not shortened.
    matches = [
        make_match(0, 2020, "NA"),
        make_match(1, 2020),
        make_match(2, 2021),
        make_match(3, 2021),
        make_match(4, 2021),
    ]
    balls = [
        {
            "match_id": match_id,
            "inning": 1,
            "over": over,
            "ball": 1,
            "total_runs": 4 + over // 2,
        }
        for match_id in range(5)
        for over in range(20)
    ]
    halfway_state = {
        "inning": 2,
        "over": 10,
        "ball": 1,
        "wickets_lost": 0,
        "balls_left": 60,
    }
    reductions = [(3, 6), (3, 0), (4, 6)]
    stoppages = [
        {**halfway_state, "match_id": match_id, "balls_left_after": balls_left}
        for match_id, balls_left in reductions
    ]
    targets_df = rain.rain_revised_targets(
        make_feed_df(spark, schemas.MATCHES, matches),
        make_feed_df(spark, schemas.DELIVERIES, balls),
        make_feed_df(spark, schemas.STOPPAGES, stoppages),
    )
    sorted_rows = sorted(values(targets_df, "match_id", "chase_share", "by_stoppages"))
    _, shares, by_stoppages = zip(*sorted_rows, strict=True)
    # The last ten overs account for 110 of 170 runs, which a smooth curve can only approximate.
    assert shares == pytest.approx([0.5, 110 / 170, 60 / 170, 110 / 170], abs=0.02)
    assert by_stoppages == (False, False, True, False)


def test_approx_distinct_batters_is_within_error_bounds(spark, data_dir):
    exact = sql_rows(
        data_dir,
        """SELECT period, count(*), count(DISTINCT batter)
           FROM ball_records, unnest([strftime(bowled_at, '%Y-%m'), year(bowled_at)::TEXT, 'all'])
               AS periods(period)
           WHERE batter IS NOT NULL AND bowled_at IS NOT NULL GROUP BY period ORDER BY period""",
    )
    estimated = sorted(
        map(tuple, QUERIES["approx_distinct_batters"](spark, data_dir).collect())
    )
    assert estimated == [
        (*rest, pytest.approx(n, rel=0.05, abs=2)) for *rest, n in exact
    ]


def test_approx_feed_delay_quantiles_are_within_rank_error(spark, data_dir):
    delays = dict(
        sql_rows(
            data_dir,
            """SELECT batting_team, list_sort(list((epoch_us(sent_at) - epoch_us(bowled_at)) / 1e6))
               FROM ball_records WHERE bowled_at IS NOT NULL GROUP BY batting_team""",
        )
    )
    teams = QUERIES["approx_feed_delay"](spark, data_dir).collect()
    assert {team: row_count for team, row_count, *_ in teams} == {
        t: len(d) for t, d in delays.items()
    }
    for team, row_count, *estimates in teams:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(delays[team], estimate) + 1
            max_rank = bisect_right(delays[team], estimate)
            tolerance = 0.002 * row_count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * row_count <= max_rank + tolerance


def test_busiest_batters_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(
    spark,
):
    row_count = 400_000
    batter_counts = {"a": 130_000, "b": 5000, "c": 800, "d": 600, "e": 399}
    batter_col, start = col("id").cast("string"), 0
    for name, count in batter_counts.items():
        batter_col = when(col("id").between(start, start + count - 1), name).otherwise(
            batter_col
        )
        start += count
    balls_df = spark.range(row_count).repartition(5).select(batter_col.alias("batter"))
    heavy_hitters = dict(sketches.busiest_batters(balls_df).collect())
    assert {"a", "b", "c"} <= heavy_hitters.keys() <= {"a", "b", "c", "d"}
    assert heavy_hitters == pytest.approx(
        {name: batter_counts[name] for name in heavy_hitters}, abs=0.001 * row_count
    )


def test_chase_model_beats_base_rate_on_held_out_matches(spark, sample_dir, warehouse):
    predictions = QUERIES["chase_win_model"](
        spark, sample_dir, warehouse.root
    ).toPandas()
    metrics = warehouse.journal(forecasts.MODEL_ERRORS).read().first()
    mse = ((predictions.win_probability - predictions.chaser_won) ** 2).mean()
    assert metrics.mean_squared_error == pytest.approx(mse)
    assert mse < 0.8 * metrics.baseline_mean_squared_error


def test_innings_model_beats_mean_baseline_on_held_out_matches(
    spark, sample_dir, warehouse
):
    predictions = QUERIES["innings_score_model"](
        spark, sample_dir, warehouse.root
    ).toPandas()
    metrics = warehouse.journal(forecasts.MODEL_ERRORS).read().first()
    mse = ((predictions.predicted_runs - predictions.final_runs) ** 2).mean()
    assert metrics.mean_squared_error == pytest.approx(mse)
    assert mse < 0.85**2 * metrics.baseline_mean_squared_error


def test_chase_model_scores_every_over_of_held_out_chases(spark, data_dir):
    expected = sql_rows(
        data_dir,
        """SELECT DISTINCT match_id, "over", result = 'wickets'
           FROM current_matches AS m JOIN current_balls USING (match_id)
           WHERE result IN ('runs', 'wickets') AND target_overs = '20' AND year(m.sent_at) >= 2023
               AND regexp_full_match(target_runs, '[0-9]{1,4}')
               AND inning = 2 AND "over" BETWEEN 0 AND 18""",
    )
    predictions = QUERIES["chase_win_model"](spark, data_dir).collect()
    assert Counter(row[:3] for row in predictions) == Counter(expected)
    assert all(0 <= row.win_probability <= 1 for row in predictions)


def test_innings_model_scores_every_complete_held_out_innings(spark, data_dir):
    expected = sql_rows(
        data_dir,
        """SELECT match_id, sum(scored) FILTER ("over" <= 9)::BIGINT, sum(scored)::BIGINT
           FROM current_balls WHERE inning = 1 GROUP BY match_id
           HAVING min("over") <= 9 AND max("over") > 9 AND year(min(sent_at)) >= 2023
               AND (bool_or("over" = 19) OR count(*) FILTER (is_wicket = 1) >= 10)""",
    )
    predictions = QUERIES["innings_score_model"](spark, data_dir).collect()
    assert Counter(row[:3] for row in predictions) == Counter(expected)
    assert all(np.isfinite(row.predicted_runs) for row in predictions)


def test_forecasts_have_no_data_leakage_from_future_overs(spark, sample_dir, warehouse):
    matches_df, deliveries_df = read_tables(
        spark, sample_dir, "matches_raw", "deliveries_raw"
    )
    is_future_over = (col("over") > 9) & (F.year("sent_at") == 2024)
    modified_df = deliveries_df.withColumn(
        "total_runs", when(is_future_over, 6).otherwise(col("total_runs"))
    )

    def predict_at_halfway(balls_df):
        chases_df = forecasts.chase_win_model(matches_df, balls_df, warehouse).where(
            "over = 9"
        )
        innings_df = forecasts.innings_score_model(balls_df, warehouse)
        return [
            row[-1]
            for predictions_df in (chases_df, innings_df)
            for row in sorted(predictions_df.collect())
        ]

    assert predict_at_halfway(modified_df) == pytest.approx(
        predict_at_halfway(deliveries_df)
    )


@pytest.mark.parametrize("training_matches", [0, 1])
def test_forecasts_handle_little_or_no_training_data(
    spark, sample_dir, warehouse, training_matches
):
    matches_df, deliveries_df = read_tables(
        spark, sample_dir, "matches_raw", "deliveries_raw"
    )
    candidates_df = matches_df.where("result = 'runs' AND target_overs = '20'").orderBy(
        "sent_at"
    )
    training_ids = [row.id for row in candidates_df.take(training_matches)]
    balls_df = deliveries_df.where(
        (F.year("sent_at") == 2024) | col("match_id").isin(training_ids)
    )
    chases = forecasts.chase_win_model(matches_df, balls_df, warehouse).toPandas()
    innings = forecasts.innings_score_model(balls_df, warehouse).toPandas()
    assert len(chases) and chases.win_probability.between(0, 1).all()
    assert len(innings) and np.isfinite(innings.predicted_runs).all()


def test_batter_styles_are_compact_clusters(spark, sample_dir, warehouse):
    batters = sorted(
        QUERIES["batter_style_clusters"](spark, sample_dir, warehouse.root).collect()
    )
    assert [row[:5] for row in batters] == [
        *map(pytest.approx, sql_rows(sample_dir, STYLE_FEATURES_SQL))
    ]

    points = np.array([row[2:5] for row in batters])
    clusters = np.array([row.cluster for row in batters])
    centroids = np.array([points[clusters == n].mean(axis=0) for n in range(4)])
    nearest_clusters = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_clusters == clusters).mean() >= 0.95
    assert ((points - centroids[clusters]) ** 2).sum() <= points.var(
        axis=0
    ).sum() * len(points) / 2

    stored_styles = np.array(sorted(warehouse.read("batter_styles").collect()))
    assert stored_styles[:, 1:] == pytest.approx(
        np.column_stack([np.bincount(clusters), centroids])
    )


def test_batter_styles_handle_fewer_batters_than_clusters(spark, odd_dir, warehouse):
    balls_df = read_table(spark, odd_dir, "deliveries_raw").withColumn(
        "batter", lit("Bo")
    )
    assert styles.batter_style_clusters(balls_df, warehouse).first().cluster == 0
