"""Tests for the streaming jobs, with a restart for every batch and out-of-order input."""

import os
from itertools import count

import pytest
from stumpline.plans.loading.feeds import DELIVERIES, PLAYERS
from stumpline.plans.loading.history import LOAD_AUDIT, build_task_tables
from stumpline.sources import filesystem, schemas
from stumpline.sources.journals import Journal
from stumpline.sources.tables import Table
from stumpline.sources.warehouse import Warehouse
from stumpline.streaming import landing, leaders, monitors, scores, sessions, windows
from stumpline.streaming.runner import StreamRunner, watch_folder
from tests.support import (
    timestamp_at,
    row_multiset,
    crashing,
    snapshot_files,
    values,
    write_rows,
    write_text,
)

MINUTE = 60
YEAR = 365 * 86_400


class StreamInputFolder:
    """Input directory for a streaming Parquet file source."""

    def __init__(self, spark, folder, schema):
        self.folder = folder
        self.schema = schema
        self.numbers = count()
        folder.mkdir()
        self.stream = watch_folder(spark, str(folder), schema)

    def receive(self, rows):
        write_rows(self.folder / f"{next(self.numbers)}.parquet", self.schema, rows)


@pytest.fixture
def runner(warehouse):
    return StreamRunner(warehouse)


@pytest.fixture
def batches(spark, runner, tmp_path):
    """Return a factory for functions that write rows and run a job on all available input."""

    def make_batch_runner(job, schema=schemas.DELIVERIES):
        source = StreamInputFolder(spark, tmp_path / "inbox", schema)

        def run_batch(*rows):
            if rows:
                source.receive(rows)
            job(source.stream, runner).awaitTermination()

        return run_batch

    return make_batch_runner


def ball(record_id, number=1, runs=1, bowled=0, **overrides):
    delivery_key = {"match_id": 1, "inning": 1, "over": 0, "ball": number}
    timestamps = {
        "bowled_at": timestamp_at(bowled),
        "sent_at": timestamp_at(bowled + 5),
    }
    return {
        **delivery_key,
        **timestamps,
        "record_id": record_id,
        "total_runs": runs,
        **overrides,
    }


def task(run_id, task_id, state="success", **overrides):
    timestamps = {"start_date": timestamp_at(0), "end_date": timestamp_at(MINUTE)}
    run_key = {"dag_id": "main", "run_id": run_id}
    return {**run_key, **timestamps, "task_id": task_id, "state": state, **overrides}


def writes_to(table_name):
    return lambda target, *_: target.path.endswith(table_name)


def audit(warehouse):
    audit_df = warehouse.journal(LOAD_AUDIT).read().filter("inserted_rows > 0")
    return values(audit_df, "run_id", "table_name", "inserted_rows")


def test_live_scores_publish_only_changed_innings(batches, warehouse):
    run_batch = batches(scores.live_scores)
    run_batch(ball(5, 1, runs=4), ball(2, 2, runs=None, is_wicket=1), ball(3, inning=2))
    with crashing(Journal, "append", writes_to(scores.SCORE_UPDATES)):
        run_batch(
            ball(1, 1, runs=6), ball(6, 2, runs=2), ball(3, inning=2), ball(7, None)
        )
    run_batch(ball(4, 1, runs=3))

    updates_df = warehouse.journal(scores.SCORE_UPDATES).read()
    assert values(
        updates_df, "update", "inning", "runs", "wickets", "corrected_balls"
    ) == row_multiset((1, 1, 4, 1, 0), (1, 2, 1, 0, 0), (2, 1, 6, 0, 2))
    current_rows = values(
        scores.current_scores(warehouse), "inning", "runs", "balls", "last_ball"
    )
    assert current_rows == row_multiset((1, 6, 2, 2), (2, 1, 1, 1))


def test_leaderboard_tracks_rising_and_falling_totals_and_recovers_from_crash(
    batches, warehouse
):
    run_batch = batches(
        lambda deliveries_df, runner: leaders.top_scorers(deliveries_df, runner, k=1)
    )

    def update_leaderboard(**runs):
        run_batch(
            *(
                ball(1, batter=batter, batter_runs=delta)
                for batter, delta in runs.items()
            )
        )
        return values(warehouse.read(leaders.SCORER_LEADERBOARD))

    assert update_leaderboard(Bo=6, Al=1) == row_multiset((2022, 1, "Bo", 6))
    with crashing(Table, "replace"):
        update_leaderboard(Al=2)
    assert update_leaderboard(Al=1) == row_multiset((2022, 1, "Bo", 6))
    assert update_leaderboard(Bo=-3) == row_multiset((2022, 1, "Al", 4))
    assert update_leaderboard(Bo=2) == row_multiset((2022, 1, "Bo", 5))


def test_scoring_windows_deduplicate_resent_records_regardless_of_lateness(
    batches, warehouse
):
    run_batch = batches(windows.scoring_windows)
    run_batch(
        ball(1, runs=4), ball(1, runs=4), ball(2, bowled=YEAR), ball(3, bowled_at=None)
    )
    record_at_cutoff = ball(4, is_wicket=1, sent_at=timestamp_at(10 * MINUTE))
    with crashing(Table, "upsert", writes_to(windows.SCORING_WINDOWS)):
        run_batch(
            ball(1, runs=4),
            record_at_cutoff,
            ball(5, sent_at=timestamp_at(10 * MINUTE + 1)),
        )
    run_batch()

    windows_df = warehouse.read(windows.SCORING_WINDOWS)
    assert values(
        windows_df, "window_start", "balls", "runs", "wickets"
    ) == row_multiset(
        *((timestamp_at(-minutes * MINUTE), 2, 5, 1) for minutes in (0, 10, 20)),
        *((timestamp_at(YEAR - minutes * MINUTE), 1, 1, 0) for minutes in (0, 10, 20)),
    )
    assert values(
        warehouse.journal(windows.LATE_RECORDS).read(), "record_id"
    ) == row_multiset((3,), (5,))


def test_late_delivery_merges_two_sessions(batches, warehouse):
    run_batch = batches(sessions.play_sessions)
    after_gap_seconds = 30 * MINUTE + 0.000001
    run_batch(ball(1), ball(2, bowled=20 * MINUTE), ball(3, bowled=after_gap_seconds))
    assert sessions.current_sessions(warehouse).count() == 3
    run_batch(ball(4, runs=None, bowled=10 * MINUTE))
    assert values(sessions.current_sessions(warehouse)) == row_multiset(
        (1, timestamp_at(0), timestamp_at(20 * MINUTE), 3, 2),
        (1, timestamp_at(after_gap_seconds), timestamp_at(after_gap_seconds), 1, 1),
    )


def test_each_alert_type_is_raised_once_per_run(spark, batches, warehouse):
    run_batch = batches(
        lambda tasks_df, runner: monitors.run_alerts(
            tasks_df, build_task_tables(spark), runner
        ),
        schemas.TASK_RUNS,
    )
    run_batch(
        task(1, "run_matches"),
        task(2, "send_success_email"),
        task(3, "run_matches", None),
    )
    run_batch(task(1, "run_players"), task(1, "run_deliveries", "failed"))
    assert values(monitors.read_alerts(warehouse)) == row_multiset(
        ("main", 1, "success", "[Success] main", "run_matches"),
        ("main", 1, "failure", "[Failure] main", "run_deliveries"),
    )


def test_audit_entry_confirms_load_regardless_of_arrival_order(
    spark, runner, warehouse, tmp_path
):
    task_source = StreamInputFolder(spark, tmp_path / "tasks", schemas.TASK_RUNS)
    audit_source = StreamInputFolder(spark, tmp_path / "audit", schemas.LOAD_AUDIT)

    def run_confirmation_batch(run_ids, audit_entries):
        task_source.receive([task(run_id, "run_matches") for run_id in run_ids])
        audit_source.receive(
            {
                "run_id": run_id,
                "table_name": "matches",
                "loaded_at": timestamp_at(seconds),
            }
            for run_id, seconds in audit_entries
        )
        query = monitors.confirm_loads(
            task_source.stream, audit_source.stream, build_task_tables(spark), runner
        )
        query.awaitTermination()
        return values(
            warehouse.read(monitors.LOAD_CONFIRMATIONS), "run_id", "confirmed"
        )

    assert run_confirmation_batch([1, 3], [(2, 0)]) == row_multiset(
        (1, False), (3, False)
    )
    later_entries = [(1, 6 * MINUTE), (2, 0), (3, 6 * MINUTE + 1)]
    assert run_confirmation_batch([2], later_entries) == row_multiset(
        (1, True), (2, True), (3, False)
    )


def test_manual_files_are_loaded_once_and_archived(spark, runner, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    archive_dir = tmp_path / "archive"

    def ingest():
        file_stream = landing.watch_csv_files(spark, str(landing_dir))
        landing.ingest_hand_made_files(
            file_stream, runner, str(archive_dir)
        ).awaitTermination()

    deliveries_csv = "over,match_id,inning,total_runs\r\n0,1,1,4\r\n\r\n0,1,1,2,surplus"
    write_text(landing_dir / "deliveries" / "day 1.csv", deliveries_csv)
    write_text(landing_dir / "umpires" / "list.csv", "name\nKim")
    with crashing(Journal, "append", writes_to(landing.INGESTED_FILES)):
        ingest()
    with crashing(filesystem, "move", lambda _, __, target: str(archive_dir) in target):
        ingest()
    write_text(landing_dir / "deliveries" / "copy.csv", deliveries_csv)
    write_text(landing_dir / "matches" / "empty.csv", "")
    write_text(landing_dir / "players" / "squad.csv", "name,average\n Bo ,36.9")
    ingest()

    assert values(warehouse.read("deliveries"), "runs_per_over") == row_multiset(
        *[(6,)] * 4
    )
    assert values(warehouse.read("players"), "name", "average") == row_multiset(
        ("Bo", 36)
    )
    assert values(
        landing.loaded_rows_per_file(warehouse), "entity", "loaded_rows"
    ) == row_multiset(
        ("deliveries", 2),
        ("deliveries", 2),
        ("players", 1),
        ("umpires", 0),
        ("matches", 0),
    )
    assert audit(warehouse) == row_multiset(
        (0, "deliveries", 2), (1, "deliveries", 2), (1, "players", 1)
    )
    assert (len(snapshot_files(landing_dir)), len(snapshot_files(archive_dir))) == (
        0,
        5,
    )


def test_batch_ids_from_different_streams_do_not_conflict(spark, warehouse, tmp_path):
    def ingest(warehouse_name, players):
        lines = [
            ",".join(PLAYERS.schema.names),
            *["1" + "," * (len(PLAYERS.schema) - 1)] * players,
        ]
        write_text(tmp_path / "landing" / f"{players}.csv", "\n".join(lines))
        runner = StreamRunner(Warehouse(spark, str(tmp_path / warehouse_name)))
        landing_dir = str(tmp_path / "landing")
        archive_dir = str(tmp_path / "archive")
        landing.ingest_new_files(
            PLAYERS, landing_dir, runner, archive_dir, warehouse
        ).awaitTermination()
        return audit(runner.warehouse)

    assert ingest("one", players=1) == row_multiset((0, "players", 1))
    assert ingest("other", players=2) == row_multiset((0, "players", 2))
    (tmp_path / "one" / "_checkpoints").rename(tmp_path / "lost")
    assert ingest("one", players=4) == row_multiset(
        (0, "players", 1), (0, "players", 4)
    )
    assert warehouse.count("players") == 7


def test_files_are_processed_regardless_of_modification_time(
    spark, runner, warehouse, tmp_path
):
    source = StreamInputFolder(spark, tmp_path / "inbox", schemas.DELIVERIES)
    for number, modified_at in enumerate((timestamp_at(YEAR), timestamp_at(0))):
        source.receive([ball(number)])
        os.utime(source.folder / f"{number}.parquet", (modified_at.timestamp(),) * 2)
        runner.to_folder(source.stream, "copy").awaitTermination()
    assert spark.read.parquet(warehouse.path("copy")).count() == 2


def test_batch_input_files_are_available_after_source_log_compaction(
    spark, runner, tmp_path
):
    input_paths = [
        write_text(tmp_path / "in" / "players" / f"{n}.csv", "") for n in range(11)
    ]
    seen_uris = []

    def record_input_files(_, batch):
        seen_uris.extend(
            row.address for row in runner.input_files("files", batch).collect()
        )

    file_stream = landing.watch_csv_files(
        spark, str(tmp_path / "in"), files_per_batch=1
    )
    runner.for_each_batch(file_stream, "files", record_input_files).awaitTermination()
    assert sorted(seen_uris) == sorted(f"file://{path}" for path in input_paths)
