"""End-to-end tests for the command-line interface."""

import shlex
from argparse import Namespace
from pathlib import Path

import pytest

from stumpline.catalogue import QUERIES
from stumpline.cli import main, options
from stumpline.plans.loading.feeds import FEEDS
from stumpline.sources.csv_files import write_csv
from stumpline.sources.datasets import read_table, read_tables
from stumpline.streaming import monitors, scores
from tests.support import timestamp_at, row_multiset, values, write_text


@pytest.fixture
def stumpline(spark, warehouse, monkeypatch):
    """Provide a CLI runner that uses the test session and warehouse and returns the exit code."""
    monkeypatch.setattr("stumpline.cli.build_session", lambda name: spark)
    return lambda command: main([*shlex.split(command), "--warehouse", warehouse.root])


@pytest.fixture(scope="module")
def exports(spark, sample_dir, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports")
    for table in FEEDS:
        write_csv(
            read_table(spark, sample_dir, f"{table}_raw"), str(export_dir / table)
        )
    return export_dir


def test_run_exits_nonzero_until_all_loads_succeed(
    stumpline, warehouse, sources, tmp_path
):
    run_command = f"run --run-id 1 --matches {sources['matches']} --deliveries {sources['deliveries']}"
    assert stumpline(f"{run_command} --players {tmp_path}/absent") == 1
    assert stumpline("totals") == 1
    assert stumpline(f"{run_command} --players {sources['players']}") == 0
    assert stumpline("totals") == 0

    history_dir = tmp_path / "history"
    result_dir = str(tmp_path / "result")
    stumpline(f"export-history --output {history_dir}")
    stumpline(f"query run_outcomes --data {history_dir} --output {result_dir}")
    assert values(warehouse.spark.read.parquet(result_dir)) == row_multiset(
        ("main_feed", 1, True, False)
    )

    input_option = f"--input {history_dir}/task_runs.parquet"
    stumpline(f"alert {input_option}")
    stumpline(f"confirm-loads {input_option} --audit {history_dir}/load_audit.parquet")
    assert values(monitors.read_alerts(warehouse), "kind") == row_multiset(("success",))
    assert values(
        warehouse.read(monitors.LOAD_CONFIRMATIONS), "confirmed"
    ) == row_multiset(*[(True,)] * 3)


def test_deliveries_table_maintenance_commands(
    stumpline, spark, sample_dir, warehouse, exports, capsys
):
    for run_id in (1, 2):
        stumpline(f"load deliveries --input {exports}/deliveries --run-id {run_id}")
    stumpline("compact deliveries")
    stumpline("repair")
    record_ids_df = (
        read_table(spark, sample_dir, "deliveries_raw").select("record_id").distinct()
    )
    assert warehouse.count("deliveries") == record_ids_df.count()

    capsys.readouterr()
    stumpline("superseded deliveries --keep 2")
    assert len(capsys.readouterr().out.splitlines()) == 2


def test_season_reload_and_merge_apply_same_match_corrections(
    stumpline, warehouse, exports
):
    stumpline(f"load matches --input {exports}/matches --run-id 1")
    assert stumpline(f"verify matches --input {exports}/matches") == 0
    stumpline(f"reload-season 2022 --input {exports}/matches")
    assert stumpline(f"verify matches --input {exports}/matches") == 1
    stumpline(f"merge matches --input {exports}/matches --batch a")
    reloaded_df, merged_df = (
        warehouse.read(table) for table in ("matches", "current_matches")
    )
    assert values(reloaded_df.filter("season = '2022'")) == values(
        merged_df.filter("season = '2022'")
    )


def test_feed_loads_and_manual_files_share_serving_tables(
    stumpline, warehouse, sources, exports
):
    stumpline(f"load matches --input {exports}/matches --run-id 1")
    stumpline(f"ingest-hand-made --input {Path(sources['matches']).parent}")
    stumpline(f"reload-season 2022 --input {exports}/matches")
    stumpline(f"load players --input {sources['players']} --run-id 1")
    assert values(
        warehouse.read("matches").filter("file_id IS NOT NULL"), "line_no"
    ) == row_multiset((2,))
    assert values(warehouse.read("players"), "line_no") == row_multiset(
        (2,), (3,), (None,), (None,)
    )


def test_gather_imports_files_into_data_directory(stumpline, spark, sources, tmp_path):
    data_dir = tmp_path / "data"
    stumpline(f"gather players --input {sources['players']} --data {data_dir}")
    stumpline(f"gather landing_files --input {tmp_path}/input --data {data_dir}")

    players_df, files_df = read_tables(spark, data_dir, "players_raw", "landing_files")
    assert values(players_df, "name", "average") == row_multiset(
        (" Bo ", "36.9"), ("Al", "0.5")
    )
    assert dict(files_df.select("entity", "path").collect()) == {
        table: f"{source_dir}/a.csv" for table, source_dir in sources.items()
    }


def test_schema_evolution_adds_column_without_rewriting_files(
    stumpline, warehouse, tmp_path
):
    write_text(tmp_path / "a" / "players" / "1.csv", "name,team\nBo,\n")
    write_text(
        tmp_path / "b" / "players" / "2.csv",
        ' "Caps.No" ,NAME,name\n"1,5",Al,ignored\n',
    )
    stumpline(f"append-landed --input {tmp_path}/a --batch a")
    initial_files = set(warehouse.read("landed_players").inputFiles())
    for _ in range(2):
        stumpline(f"append-landed --input {tmp_path}/b --batch b")

    players_df = warehouse.read("landed_players")
    assert values(players_df, "name", "`caps.no`") == row_multiset(
        ("Bo", None), ("Al", "1,5")
    )
    assert initial_files < set(players_df.inputFiles())
    added_columns = values(
        warehouse.read("landed_columns").filter("is_added"), "batch", "column_name"
    )
    assert added_columns == row_multiset(("a", "name"), ("a", "team"), ("b", "caps.no"))


def test_reads_jdbc_password_from_environment(spark, monkeypatch):
    # The URL and credentials are dummy test values.
    monkeypatch.setenv(options.PASSWORD_ENV_VAR, "made-up")
    url = "jdbc:postgresql://db.invalid/cricket"
    args = Namespace(jdbc_url=url, jdbc=[("user", "etl")], jdbc_direct=False)
    assert options.create_serving_store(spark, args).properties == {
        "user": "etl",
        "password": "made-up",
    }


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert QUERIES.keys() <= set(capsys.readouterr().out.split())


def test_docs_describe_every_query():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"**`{name}`**" not in docs] == []
