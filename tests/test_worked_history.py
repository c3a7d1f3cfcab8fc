"""Tests on a small synthetic run history and landing folder, with hand-computed results."""

from datetime import date

import pytest

from stumpline.catalogue import QUERIES
from stumpline.plans.monitoring.volumes import load_volume_anomalies
from stumpline.sources import schemas
from tests.support import (
    timestamp_at,
    row_multiset,
    rounded_multiset,
    make_df,
    values,
    write_tables,
)

MARCH = date(2022, 3, 1)
TRIGGER_SECONDS_BY_RUN = {1: 0, 2: 100, 3: 150, 4: 200.5, 5: 300, 6: 400}


def task(run_id, task_id, state, start=None, end=None, tries=1):
    run = {
        "dag_id": "main",
        "run_id": run_id,
        "execution_date": timestamp_at(TRIGGER_SECONDS_BY_RUN[run_id]),
    }
    offsets = {"start_date": start, "end_date": end}
    timestamps = {
        name: timestamp_at(seconds)
        for name, seconds in offsets.items()
        if seconds is not None
    }
    return {
        **run,
        **timestamps,
        "task_id": task_id,
        "state": state,
        "try_number": tries,
    }


def make_audit_entry(run_id, table, row_count, seconds):
    return {
        "run_id": run_id,
        "table_name": table,
        "inserted_rows": row_count,
        "loaded_at": timestamp_at(seconds),
    }


def make_landing_file(file_id, entity, seconds, content):
    metadata = {"path": f"/{file_id}.csv", "landed_at": timestamp_at(seconds)}
    return {"file_id": file_id, "entity": entity, "content": content, **metadata}


TASKS = [
    task(1, "run_matches", "failed", 0, 10),
    task(1, "send_failure_email", "success", 5),
    task(2, "run_matches", "failed", 5, 20, tries=2),
    task(2, "send_success_email", "success"),
    task(3, "run_matches", "running"),
    task(4, "run_matches", "success", 200, 230),
    task(4, "generate_report_email", "success", 230),
    task(4, "send_success_email", "failed"),
    task(5, "run_matches", "success", 230, 240),
    task(6, "run_matches", "failed"),
    task(6, "send_failure_email", "success"),
]
AUDIT = [
    *[make_audit_entry(4, "matches", 10, 230)] * 2,
    make_audit_entry(4, "matches", None, 235),
    make_audit_entry(1, "matches", 7, 235),
    make_audit_entry(9, "players", 3, 50),
]
RAGGED_CSV = 'id,venue\r\n\r\n 7 ,"Oval, North"\nid,venue\n8'
FILES = [
    make_landing_file(1, "matches", 230, RAGGED_CSV),
    make_landing_file(2, "matches", 230.5, RAGGED_CSV),
    make_landing_file(3, "matches", 999, 'venue,extra\n"open'),
    make_landing_file(4, "players", 60, None),
    make_landing_file(5, "umpires", 0, "a,b,c,d\n1, 2,2022-03-01,\n2147483648,3,,"),
]

EXPECTED = {
    "latest_inserted": [
        ("matches", 4, None, timestamp_at(235)),
        ("players", 9, 3, timestamp_at(50)),
    ],
    "reconcile_load_audit": [
        (4, "matches", "audited_again", 2, 10),
        (5, "matches", "not_audited", 0, None),
        (1, "matches", "audited_without_success", 1, 7),
        (9, "players", "audited_without_success", 1, 3),
    ],
    "table_growth": [
        ("matches", timestamp_at(230), 4, 10, 1, 10),
        ("matches", timestamp_at(235), 1, 7, 2, 17),
        ("matches", timestamp_at(235), 4, None, 3, 17),
        ("players", timestamp_at(50), 9, 3, 1, 3),
    ],
    "file_load_latency": [
        (1, "matches", 4, timestamp_at(230), 0),
        (2, "matches", 1, timestamp_at(235), 4),
        (3, "matches", None, None, None),
        (4, "players", None, None, None),
        (5, "umpires", None, None, None),
    ],
    "notification_audit": [
        ("main", 1, "send_failure_email", "early", "success"),
        ("main", 2, "send_failure_email", "missed", None),
        ("main", 2, "send_success_email", "unexpected", "success"),
        ("main", 4, "send_success_email", "missed", "failed"),
        ("main", 5, "send_success_email", "missed", None),
        ("main", 5, "generate_report_email", "missed", None),
    ],
    "load_outages": [
        ("main", "run_matches", 1, timestamp_at(0), 2, timestamp_at(200.5), 200.5),
        ("main", "run_matches", 6, timestamp_at(400), 1, None, None),
    ],
    "task_reliability": [
        ("run_matches", MARCH, 6, 2, 3, 1, 0.4, 10, 30),
        ("send_failure_email", MARCH, 2, 2, 0, 0, 1, None, None),
        ("send_success_email", MARCH, 2, 1, 1, 0, 0.5, None, None),
        ("generate_report_email", MARCH, 1, 1, 0, 0, 1, None, None),
    ],
    "load_concurrency": [("matches", MARCH, 4, 1, 2)],
    "infer_csv_schemas": [
        *(
            (n, *column, "string")
            for n in (1, 2)
            for column in ((1, "id"), (2, "venue"))
        ),
        (3, 1, "venue", "string"),
        (3, 2, "extra", "string"),
        (5, 1, "a", "bigint"),
        (5, 2, "b", "double"),
        (5, 3, "c", "date"),
        (5, 4, "d", "string"),
    ],
    "quarantine_csv_lines": [
        *((n, 4, "matches", "repeated_header", "id,venue") for n in (1, 2)),
        *((n, 5, "matches", "too_few_cells", "8") for n in (1, 2)),
        (3, 2, "matches", "open_quote", '"open'),
    ],
    "detect_header_drift": [(3, "matches", "extra", "id", False)],
    "find_repeated_files": [(2, "matches", "/2.csv", 1, 2)],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("history"),
        task_runs=TASKS[::-1],
        task_tables=[
            {"task_id": "run_matches", "table_name": "matches", "report_order": 1}
        ],
        load_audit=AUDIT,
        landing_files=FILES[::-1],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_results(spark, worked_dir, name):
    assert values(QUERIES[name](spark, worked_dir)) == rounded_multiset(*EXPECTED[name])


def test_landed_matches_are_read_by_column_name(spark, worked_dir):
    matches_df = QUERIES["read_landed_matches"](spark, worked_dir)
    lines = [(3, 7, "Oval, North"), (4, None, "venue"), (5, 8, None)]
    expected = row_multiset(
        *((n, *line) for n in (1, 2) for line in lines), (3, 2, None, "open")
    )
    assert values(matches_df, "file_id", "line_no", "id", "venue") == expected


def test_only_loads_below_half_or_above_twice_the_median_are_anomalies(spark):
    counts = [1, 100, 100, None, 100, 100, 50, 200, 49, 201]
    entries = [
        make_audit_entry(run_id, "matches", count, 0)
        for run_id, count in enumerate(counts)
    ]
    anomalies_df = load_volume_anomalies(
        make_df(spark, schemas.LOAD_AUDIT, entries * 2)
    )
    flagged = values(anomalies_df, "inserted_rows", "baseline", "direction")
    assert flagged == row_multiset((49, 100, "low"), (201, 100, "high"))
