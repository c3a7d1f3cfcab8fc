"""Tests for post-run notifications and log template extraction."""

import pytest

from stumpline.catalogue import QUERIES
from stumpline.plans.loading.history import build_task_tables
from stumpline.plans.monitoring import logs
from stumpline.sources import schemas
from tests.support import timestamp_at, row_multiset, sql_rows, make_df, values

DAY = 86_400


def task(run_id, task_id, state, seconds=0):
    run = {"dag_id": "main", "run_id": run_id, "execution_date": timestamp_at(seconds)}
    return {**run, "task_id": task_id, "state": state}


def log_of(task, content=None, root="/logs"):
    name = f"main_{task['task_id']}_{task['execution_date'].isoformat()}"
    return {"path": f"{root}/{name}.log", "content": content}


def make_history_tables(spark, tasks, log_records=()):
    task_runs = make_df(spark, schemas.TASK_RUNS, tasks)
    return (
        task_runs,
        build_task_tables(spark),
        make_df(spark, schemas.LOG_FILES, log_records),
    )


def test_templates_mask_parameters_and_flag_new_patterns(spark):
    # These log messages are synthetic.
    messages = [
        *(
            f"ERROR Refused: host {host} closed port 543{n}"
            for n, host in enumerate("abcd")
        ),
        'ERROR BadCell: cannot read "12, not out"',
        "ERROR DiskFull: no space left",
    ]
    days = [0, 1, 2, 99, 3, 100]
    tasks = [task(n, "run_matches", "failed", day * DAY) for n, day in enumerate(days)]
    contents = [
        f"t INFO starting\nt {message}\n\tat some frame" for message in messages
    ]
    successful_task = task(9, "run_players", "success")
    log_records = [
        *map(log_of, tasks, contents),
        log_of(successful_task, "t WARN all is well"),
    ]
    task_runs, _, log_files = make_history_tables(
        spark, [*tasks, successful_task], log_records
    )

    catalogue = logs.template_catalogue(logs.incident_templates(task_runs, log_files))
    assert values(catalogue, "template", "incidents", "is_new") == row_multiset(
        ("INFO starting", 6, False),
        ("ERROR Refused: host <*> closed port <*>", 4, False),
        ("ERROR BadCell: cannot read <*>", 1, False),
        ("ERROR DiskFull: no space left", 1, True),
    )


def test_templates_cover_all_failed_task_messages(spark, data_dir):
    failed_logs = sql_rows(
        data_dir,
        "SELECT content FROM task_logs WHERE state = 'failed' AND content IS NOT NULL",
    )
    lines = [
        line.split(" ") for (content,) in failed_logs for line in content.split("\n")
    ]
    timestamped_lines = [
        tokens for tokens in lines if len(tokens) > 2 and tokens[0][:1].isalnum()
    ]
    messages = [tokens for tokens in timestamped_lines if tokens[1].isupper()]
    catalogue = QUERIES["failure_log_templates"](spark, data_dir).collect()
    assert sum(template.lines for template in catalogue) == len(messages)
    assert len(catalogue) < len(messages) / 20
