"""Tests for merges, repairs, reloads and compaction of stored tables."""

from collections import Counter

import pytest
from stumpline.plans.loading.feeds import DELIVERIES, MATCHES
from stumpline.plans.maintenance import overs, repairs, upserts
from stumpline.sources import filesystem, schemas
from stumpline.sources.datasets import read_table
from stumpline.sources.journals import Journal
from tests.support import row_multiset, crashing, make_feed_df, sql_rows, values


@pytest.fixture(params=["ordinary matches", "hot matches"])
def any_match_size(request, monkeypatch):
    if request.param == "hot matches":
        monkeypatch.setattr(overs, "HOT_KEY_ROWS", 0)


def make_match_records(spark, *records):
    fields = ("id", "record_id", "winner", "date")
    return make_feed_df(
        spark, schemas.MATCHES, [dict(zip(fields, record)) for record in records]
    )


def make_ball_records(spark, *records):
    fields = ("over", "ball", "record_id", "total_runs")
    innings_key = {"match_id": 1, "inning": 1}
    rows = [innings_key | dict(zip(fields, record, strict=True)) for record in records]
    return make_feed_df(spark, schemas.DELIVERIES, rows)


def test_upsert_keeps_latest_match_record_regardless_of_arrival_order(spark, warehouse):
    first_df = make_match_records(
        spark, (1, 5, "Owls"), (2, 2, "Bats"), (None, 3, "Lost")
    )
    second_df = make_match_records(
        spark, (1, 1, "Old"), (2, 6, None), (3, 4, "New"), (3, 4, "New")
    )
    for batch_id, batch_df in {
        "a": first_df,
        "b": second_df,
        "a again": first_df,
    }.items():
        upserts.upsert_matches(batch_df, warehouse, batch_id)

    stored_df = warehouse.read(upserts.MATCH_TABLE)
    assert values(stored_df, "id", "winner") == row_multiset(
        (1, "Owls"), (2, None), (3, "New")
    )
    log_entries = values(
        warehouse.journal(upserts.MERGE_LOG).read(), "batch", "inserted", "updated"
    )
    assert log_entries == row_multiset(("a", 2, 0), ("b", 1, 1), ("a again", 0, 0))
    assert values(
        warehouse.journal("keyless_matches").read("a"), "winner"
    ) == row_multiset(("Lost",))


def test_failed_upsert_can_be_retried(spark, warehouse):
    upserts.upsert_matches(make_match_records(spark, (1, 1, "Old")), warehouse, "a")
    correction_df = make_match_records(spark, (1, 2, "New"))
    with crashing(
        filesystem, "move", lambda _, __, target: upserts.MATCH_TABLE in target
    ):
        upserts.upsert_matches(correction_df, warehouse, "b")
    assert values(warehouse.read(upserts.MATCH_TABLE), "winner") == row_multiset(
        ("Old",)
    )

    with crashing(
        Journal, "append", lambda journal, *_: upserts.MERGE_LOG in journal.path
    ):
        upserts.upsert_matches(correction_df, warehouse, "b")
    upserts.upsert_matches(correction_df, warehouse, "b")
    assert values(warehouse.read(upserts.MATCH_TABLE), "winner") == row_multiset(
        ("New",)
    )
    assert warehouse.journal(upserts.MERGE_LOG).read("b").first().updated == 1


@pytest.mark.usefixtures("any_match_size")
def test_late_arriving_deliveries_update_over_totals(spark, warehouse):
    on_time_df = make_ball_records(
        spark, (0, 1, 1, 1), (0, 2, 2, 1), (1, 1, 9, 2), (2, 1, 4, None)
    )
    late_df = make_ball_records(
        spark, (0, 2, 5, 4), (0, 3, 6, 6), (1, 1, 3, 0), (None, 1, 7, 1)
    )
    upserts.merge_deliveries(on_time_df, warehouse, "prompt")
    upserts.merge_deliveries(late_df, warehouse, "late")
    assert values(
        upserts.read_ball_changes(warehouse), "record_id", "runs_per_over", "change"
    ) == row_multiset(
        (1, 11, "retotalled"),
        (5, 11, "updated"),
        (6, 11, "inserted"),
        (9, 2, "unchanged"),
        (4, None, "unchanged"),
    )
    assert values(
        warehouse.journal("keyless_deliveries").read(), "record_id"
    ) == row_multiset((7,))

    replay_result = upserts.merge_deliveries(late_df, warehouse, "late again")
    assert replay_result.version.rows_written == 0


@pytest.mark.usefixtures("any_match_size")
def test_repair_deduplicates_table_loaded_twice(spark, odd_dir, warehouse):
    loaded_df = DELIVERIES.clean(read_table(spark, odd_dir, "deliveries_raw"))
    stored_row_count = sum(
        warehouse.append("deliveries", loaded_df, batch_id) for batch_id in ("a", "b")
    )
    repairs.repair_doubled_table(warehouse)

    expected = sql_rows(
        odd_dir,
        """SELECT record_id, 2 * count(*) - 1,
               sum(total_runs) OVER (PARTITION BY match_id, inning, "over")::BIGINT
           FROM deliveries_raw GROUP BY record_id, match_id, inning, "over", total_runs""",
    )
    repaired_df = warehouse.read("deliveries")
    assert values(
        repaired_df, "record_id", "copies_removed", "runs_per_over"
    ) == Counter(expected)
    assert set(loaded_df.columns) <= set(repaired_df.columns)
    log_df = warehouse.journal(repairs.REPAIR_LOG).read()
    assert values(log_df, "rows_before", "rows_after") == row_multiset(
        (stored_row_count, len(expected))
    )


def test_repair_fails_on_null_record_id(spark, warehouse):
    null_id_df = DELIVERIES.clean(
        make_ball_records(spark, (0, 1, None, 1), (0, 2, None, 1))
    )
    warehouse.append("deliveries", null_id_df, "a")
    with pytest.raises(ValueError, match="without a record_id"):
        repairs.repair_doubled_table(warehouse)
    assert values(warehouse.read("deliveries")) == values(null_id_df)


@pytest.mark.parametrize(("season", "dropped"), [("2022", {1, 3}), ("x", {6})])
def test_reload_season_leaves_other_seasons_unchanged(
    spark, warehouse, season, dropped
):
    match_seasons = [
        (1, "2022"),
        (1, "2022"),
        (2, "2022"),
        (2, "2021"),
        (3, "y"),
        (3, "x"),
        (3, "x"),
    ]
    records = [
        (match_id, n, None, f"01-01-{year}")
        for n, (match_id, year) in enumerate(match_seasons, 1)
    ]
    matches_df = make_match_records(spark, *records)
    table = warehouse.table(MATCHES.table, MATCHES.layout())
    table.append(MATCHES.clean(matches_df), "a")
    other_season_files = table.read(["2021"]).inputFiles()

    for _ in range(2):
        stored_df = repairs.reload_season(matches_df, warehouse, season)
        assert values(stored_df, "record_id") == Counter(
            (n,) for n in range(1, 8) if n not in dropped
        )
    assert table.read(["2021"]).inputFiles() == other_season_files
